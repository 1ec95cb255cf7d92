"""DuckDB SQL queries for snapshot reads and company registry history."""

from tenderlens.cleaning.sql import TYPED_EXPOSED_PERSONS, TYPED_REGISTRY

REGISTRY_AS_OF = f"""
    SELECT id_camara, id_matricula_mercantil, nombre_razon_social, id_empresa, id_nit_empresa,
           tipo_estado_matricula, fecha_cancelacion, fecha_corte_datos
    FROM ({TYPED_REGISTRY}) WHERE fecha_corte_datos = DATE '2024-03-24'
"""

LATEST_PARTIES = f"""
    SELECT * FROM (
        SELECT 'company_registry' AS dataset, id_nit_empresa AS party_id,
               nombre_razon_social AS party_name, fecha_corte_datos
        FROM ({TYPED_REGISTRY})
        UNION ALL
        SELECT 'exposed_persons', id_nit_pep, nombre_pep, fecha_corte_datos
        FROM ({TYPED_EXPOSED_PERSONS}))
    QUALIFY fecha_corte_datos = max(fecha_corte_datos) OVER (PARTITION BY dataset)
"""

_REGISTRATIONS = f"""
    SELECT * FROM ({TYPED_REGISTRY})
    WHERE id_camara IS NOT NULL AND id_matricula_mercantil IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_camara, id_matricula_mercantil, fecha_corte_datos
        ORDER BY fecha_actualizacion DESC, tipo_estado_matricula DESC, id_nit_rep_leg DESC,
                 nombre_razon_social DESC) = 1
"""

REGISTRY_CHANGES = f"""
    SELECT id_camara, id_matricula_mercantil,
           CASE WHEN a.fecha_corte_datos IS NULL THEN 'added'
                WHEN b.fecha_corte_datos IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           a.tipo_estado_matricula AS old_status, b.tipo_estado_matricula AS new_status,
           a.id_nit_rep_leg AS old_representative, b.id_nit_rep_leg AS new_representative
    FROM (SELECT * FROM ({_REGISTRATIONS}) WHERE fecha_corte_datos = DATE '2024-03-24') a
    FULL JOIN (SELECT * FROM ({_REGISTRATIONS}) WHERE fecha_corte_datos = DATE '2024-03-31') b
    USING (id_camara, id_matricula_mercantil)
    WHERE change_kind != 'changed' OR old_status IS DISTINCT FROM new_status
       OR old_representative IS DISTINCT FROM new_representative
"""

MERGED_REGISTRY = f"""
    SELECT id_camara, id_matricula_mercantil, nombre_razon_social, tipo_estado_matricula,
           id_nit_rep_leg, fecha_actualizacion,
           min(fecha_corte_datos) OVER registration AS first_cut,
           max(fecha_corte_datos) OVER registration AS last_cut
    FROM ({_REGISTRATIONS})
    WINDOW registration AS (PARTITION BY id_camara, id_matricula_mercantil)
    QUALIFY fecha_corte_datos = last_cut
"""
