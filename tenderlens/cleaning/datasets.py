"""Dataset definitions for the thirteen exports.

Each field declares the snapshot column, its source header as published by the public portal
(including typos) and its cleaning rule. These are the columns that jobs depend on. Any other
columns in a wide export are named after their headers, with types inferred from those names.
"""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tenderlens.cleaning import rules
from tenderlens.cleaning.layout import Dataset, DerivedField, Field
from tenderlens.functions.text import empty_as_null

PROCESSES = Dataset(
    "tender_processes",
    (
        Field("id_proceso", "ID del Proceso"),
        Field("id_portafolio", "ID del Portafolio"),
        Field("id_referencia", "Referencia del Proceso"),
        Field("id_nit_entidad", "Nit Entidad"),
        Field("nombre_entidad", "Entidad"),
        Field("nombre_depto_entidad", "Departamento Entidad"),
        Field("nombre_ciudad_entidad", "Ciudad Entidad"),
        Field("tipo_orden_territorial_entidad", "OrdenEntidad"),
        Field("nombre_contrato", "Nombre del Procedimiento"),
        Field("desc_contrato", "Descripción del Procedimiento"),
        Field("tipo_fase", "Fase"),
        Field("tipo_contratacion", "Modalidad de Contratacion"),
        Field("tipo_contrato", "Tipo de Contrato"),
        Field("id_codigo_categoria", "Codigo Principal de Categoria"),
        Field("cantidad_duracion", "Duracion"),
        Field("tipo_duracion", "Unidad de Duracion"),
        Field("cantidad_prov_invitados", "Proveedores Invitados"),
        Field(
            "fecha_publicacion",
            "Fecha de Publicacion del Proceso",
            rules.MONTH_FIRST_DATE,
            api_alias="fecha_de_publicacion_del",
        ),
        Field(
            "fecha_actualizacion",
            "Fecha de Ultima Publicación",
            rules.MONTH_FIRST_DATE,
            api_alias="fecha_de_ultima_publicaci",
        ),
        Field(
            "fecha_recep_resp",
            "Fecha de Recepcion de Respuestas",
            rules.MONTH_FIRST_DATE,
            api_alias="fecha_de_recepcion_de",
        ),
        Field("fecha_adjudicacion", "Fecha Adjudicacion", rules.MONTH_FIRST_DATE),
        Field("monto_precio_base", "Precio Base", rules.AMOUNT),
        Field("monto_total_adjudicado", "Valor Total Adjudicacion", rules.AMOUNT),
        Field("id_nit_proveedor", "NIT del Proveedor Adjudicado"),
        Field(
            "nombre_proveedor",
            "Nombre del Proveedor Adjudicado",
            rules.NAME,
            api_alias="nombre_del_proveedor",
        ),
        Field("tipo_estado_apertura", "Estado de Apertura del Proceso"),
        Field("tipo_estado_resumen", "Estado Resumen", api_alias="estadoresumen"),
        Field("desc_url_proceso", "URLProceso", rules.LINK),
    ),
)

ANNUAL_PLAN = Dataset(
    "annual_plan",
    tuple(
        field
        for field in PROCESSES.fields
        if field.column not in ("nombre_depto_entidad", "tipo_estado_resumen")
    ),
    partition_by=("tipo_estado_apertura", "tipo_fase"),
)

OFFERS = Dataset(
    "tender_offers",
    (
        Field("id_oferta", "Identificador de la Oferta"),
        Field("id_proceso_compra", "ID del Proceso de Compra"),
        Field("id_referencia", "Referencia del Proceso"),
        Field("desc_oferta", "Referencia de la Oferta"),
        Field("fecha_registro_oferta", "Fecha de Registro", rules.DAY_FIRST_DATE),
        Field("monto_oferta", "Valor de la Oferta", rules.AMOUNT),
        Field("desc_moneda_monto", "Moneda"),
        Field("id_nit_entidad", "NIT Entidad Compradora"),
        Field("nombre_entidad", "Entidad Compradora"),
        Field("tipo_contratacion", "Modalidad"),
        Field("tipo_invitacion_directa", "Invitacion Directa"),
        Field("id_nit_proveedor", "NIT del Proveedor"),
        Field("nombre_proveedor", "Nombre Proveedor", rules.NAME),
    ),
    partition_by=("tipo_contratacion",),
    date_rule=rules.DAY_FIRST_DATE,
)

REGISTRY = Dataset(
    "company_registry",
    (
        Field("id_matricula_mercantil", "matricula"),
        Field("id_camara", "codigo_camara"),
        Field("nombre_camara", "camara_comercio", rules.NAME),
        Field("nombre_razon_social", "razon_social", rules.NAME),
        Field("tipo_identificacion", "clase_identificacion"),
        Field("id_empresa", "numero_identificacion"),
        Field("id_nit_empresa", "nit"),
        Field("id_digito_verificacion", "digito_verificacion"),
        Field("id_ciiu_principal", "cod_ciiu_act_econ_pri"),
        Field("tipo_organizacion", "organizacion_juridica"),
        Field("tipo_estado_matricula", "estado_matricula"),
        Field("fecha_matricula", "fecha_matricula", rules.REGISTRY_DATE),
        Field("fecha_ultima_renovacion", "fecha_renovacion", rules.REGISTRY_DATE),
        Field("fecha_vigencia", "fecha_vigencia", rules.REGISTRY_DATE),
        Field("fecha_cancelacion", "fecha_cancelacion", rules.REGISTRY_DATE),
        Field("id_nit_rep_leg", "Num Identificacion Representante Legal"),
        Field("nombre_rep_leg", "Representante Legal", rules.NAME),
        Field("fecha_actualizacion", "fecha_actualizacion", rules.YEAR_FIRST_TIMESTAMP),
    ),
    partition_by=("tipo_estado_matricula",),
    date_rule=rules.REGISTRY_DATE,
    other_rules=(("nombre|primer|segundo|sigla|(id_)?inscripcion", rules.NAME),),
)

EXPOSED_PERSONS = Dataset(
    "exposed_persons",
    (
        Field("id_nit_pep", "NUMERO_DOCUMENTO"),
        Field("nombre_pep", "NOMBRE_PEP", rules.NAME),
        Field("nombre_cargo_pep", "DENOMINACION_CARGO"),
        Field("nombre_entidad", "NOMBRE_ENTIDAD"),
        Field("fecha_vinculacion", "FECHA_VINCULACION", rules.MONTH_FIRST_TIMESTAMP),
        Field(
            "fecha_desvinculacion", "FECHA_DESVINCULACION", rules.MONTH_FIRST_TIMESTAMP
        ),
        Field("desc_url_hoja_vida_pep", "ENLACE_HOJA_VIDA_SIGEP"),
    ),
    date_rule=rules.MONTH_FIRST_TIMESTAMP,
)

SENSITIVE_POSTS = Dataset(
    "sensitive_posts",
    (
        Field("id_nit_identificacion", "IDENTIFICACION_FUNCIONARIO"),
        Field("tipo_identificacion", "TIPO_DCTO"),
        Field("nombre_empleado", "NOMBRE_COMPLETO", rules.NAME),
        Field("nombre_entidad", "NOMBRE_INSTITUCION"),
        Field("nombre_depto_entidad", "DPTO_INSTITUCION"),
        Field("nombre_cargo", "DENOMINACION_EMPLEO_ACTUAL"),
        Field("tipo_nivel_jerarquico", "NIVEL_JERARQUICO_EMPLEO"),
        Field(
            "tipo_nombramiento",
            "TIPO_NOMBRAMIENTO",
            rules.text_with_default("NO DEFINIDO"),
        ),
        Field("numero_meses_exp_pub", "MESES_EXPERIENCIA_PUBLICO"),
        Field("monto_asignacion_salarial", "ASIG_BASICA", rules.AMOUNT_WITH_COMMAS),
        Field("fecha_vinculacion", "FECHA_VINCULACION", rules.MONTH_FIRST_TIMESTAMP),
    ),
    partition_by=("tipo_nombramiento",),
    date_rule=rules.MONTH_FIRST_TIMESTAMP,
)

UNFINISHED_WORKS = Dataset(
    "unfinished_works",
    (
        Field("id_obra", "COD_OBRA"),
        Field("id_contrato", "NUMERO_CONTRATO_2002"),
        Field("id_nit_entidad", "ENTIDAD_2010", rules.FORMATTED_ID),
        Field("nombre_entidad", "NOMBREENTIDAD_2000"),
        Field("nombre_rol", "ROL_2006"),
        Field("id_rol", "IDENTIFICACION_2006"),
        Field("nombre_rol_1", "NOMBRE_2006"),
        Field("id_departamento", "COD_DEPARTAMENTO_2004", rules.NUMERIC_CODE),
        Field("id_ciudad", "COD_CIUDAD_2004", rules.NUMERIC_CODE),
        Field("id_sector", "COD_SECTOR_2000", rules.NUMERIC_CODE),
        Field("desc_obra_inconclusa", "DESCRIPCION_2007"),
        Field("fecha_acta", "FECHA_2011", rules.ISO_DATE),
        Field("fecha_modificacion", "FECHA_INICIO_2002", rules.ISO_DATE),
        Field("monto_contrato", "VALOR_CONTRATO_2002", rules.AMOUNT),
        Field("monto_presupuesto_total", "PRESUPUESTO_TOTAL_2000", rules.AMOUNT),
        Field("numero_dias_plazo", "PLAZO_EN_DIAS_2002", rules.INTEGER),
        Field("por_ultimo_avance", "ULTIMO_AVANCE_2000", rules.PERCENTAGE),
        Field("numero_area_contratada", "AREA_CONTRATADA_2000", rules.MEASURE),
        Field("numero_latitud_inicial", "LATITUDINICIAL_2000", rules.MEASURE),
        Field("numero_longitud_inicial", "LONGITUDINICIAL_2000", rules.MEASURE),
    ),
    date_rule=rules.ISO_DATE,
    other_rules=(
        ("(numero_)?(area|latitud|longitud)", rules.MEASURE),
        ("nit_2001|id_nit_entidad", rules.FORMATTED_ID),
    ),
)

FISCAL_LIABILITIES = Dataset(
    "fiscal_liabilities",
    (
        Field("nombre_responsable_fiscal", "Responsable Fiscal", rules.VERBATIM),
        Field("id_responsable_fiscal", "Tipo y Num Docuemento", rules.VERBATIM),
        Field("nombre_entidad_afectada", "Entidad Afectada", rules.VERBATIM),
        Field("tipo_respons_responsable_fiscal", "TR", rules.VERBATIM),
        Field("cant_registros_responsable_fiscal", "R", rules.INTEGER),
        Field("desc_apertura_sancion_colusion", "Ente que Reporta", rules.VERBATIM),
        Field("nombre_depto_entidad", "Departamento", rules.VERBATIM),
        Field("nombre_mcpio_entidad", "Municipio", rules.VERBATIM),
    ),
    keep=lambda: empty_as_null(F.col("cant_registros_responsable_fiscal")).isNull(),
)

CANCELLED_CONTRACTS = Dataset(
    "cancelled_contracts",
    (
        Field("id_contrato", "ID Contrato"),
        Field("id_proceso_compra", "Proceso de Compra"),
        Field("id_nit_entidad", "Nit Entidad"),
        Field("nombre_entidad", "Nombre Entidad"),
        Field("tipo_estado_contrato", "Estado Contrato"),
        Field("tipo_contrato", "Tipo de Contrato"),
        Field("desc_proceso", "Descripcion del Proceso"),
        Field("id_proveedor", "Documento Proveedor"),
        Field("nombre_proveedor", "Proveedor Adjudicado", rules.NAME),
        Field(
            "id_nit_rep_legal",
            "Identificación Representante Legal",
            api_alias="identificaci_n_representante",
        ),
        Field("nombre_representante_legal", "Nombre Representante Legal", rules.NAME),
        Field("fecha_firma", "Fecha de Firma", rules.DAY_FIRST_DATE),
        Field(
            "fecha_inicio_contrato",
            "Fecha de Inicio del Contrato",
            rules.DAY_FIRST_DATE,
        ),
        Field("fecha_fin_contrato", "Fecha de Fin del Contrato", rules.DAY_FIRST_DATE),
        Field("monto_contrato", "Valor del Contrato", rules.AMOUNT),
        Field("monto_pagado", "Valor Pagado", rules.AMOUNT),
        Field("monto_pendiente_pago", "Valor Pendiente de Pago", rules.AMOUNT),
        Field("desc_url_proceso", "URLProceso", rules.LINK),
        Field("fecha_modificacion", "FechaModificacion", rules.DAY_FIRST_TIMESTAMP),
    ),
    date_rule=rules.DAY_FIRST_DATE,
    other_rules=(("(nombre_)?nacionalidad", rules.NAME),),
)

DELIVERIES = Dataset(
    "contract_deliveries",
    (
        Field("id_contrato", "IdentificadorContrato"),
        Field("nombre_plan", "NombrePlan"),
        Field("tipo_ejecucion", "TipoEjecucion"),
        Field("porc_avance_esper", "PorcentajeDeAvanceEsperado", rules.PERCENTAGE),
        Field("cant_recibir", "CantidadPorRecibir"),
        Field("cant_recibida", "CantidadRecibida"),
        Field(
            "fecha_entrega_esperada",
            "FechaDeEntregaEsperada",
            rules.FRACTIONAL_TIMESTAMP,
        ),
        Field("fecha_entrega_real", "FechaDeEntregaReal", rules.DELIVERY_TIMESTAMP),
        Field("fecha_creacion", "FechaCreacion", rules.FRACTIONAL_TIMESTAMP),
    ),
    partition_by=("tipo_ejecucion",),
    date_rule=rules.FRACTIONAL_TIMESTAMP,
)

SANCTIONS = Dataset(
    "supplier_sanctions",
    (
        Field("id_contrato", "ID Contrato"),
        Field("id_proceso", "ID Proceso"),
        Field("id_entidad", "Codigo Entidad Creadora"),
        Field("nombre_entidad", "Nombre Entidad Creadora", rules.NAME),
        Field("id_contratista", " Codigo Proveedor Objeto de la Multa"),
        Field(
            "nombre_contratista_sancionado",
            "Nombre Proveedor Objeto de la Multa",
            rules.NAME,
        ),
        Field("monto_sancion", "Valor", rules.AMOUNT),
        Field("monto_sancion_pagado", "Valor Pagado", rules.AMOUNT),
        Field("fecha_registro_sanacion", "Fecha Evento", rules.MONTH_FIRST_TIMESTAMP),
        Field("codigo_acto", "Numero de Acto"),
        Field("tipo_sancion", "Tipo de Sancion"),
        Field("tipo_estado", "Estado"),
        Field("numero_version", "Numero de Version"),
    ),
    date_rule=rules.MONTH_FIRST_TIMESTAMP,
)

STORE_ORDERS = Dataset(
    "store_orders",
    (
        Field("id_orden_compra", "Identificador de la Orden"),
        Field("nombre_entidad", "Entidad"),
        Field("nombre_proveedor", "Proveedor", rules.NAME),
        Field("id_nit_proveedor", "NIT Proveedor"),
        Field("tipo_estado_orden", "Estado", rules.text_with_default("NoDefinido")),
        Field("desc_items_orden_compra", "Items"),
        Field("monto_total_orden_compra", "Total", rules.AMOUNT),
        Field("fecha_orden_compra", "Fecha", rules.UNPADDED_MONTH_FIRST_TIMESTAMP),
    ),
    partition_by=("tipo_estado_orden",),
    other_rules=(("(nombre_)?solicitante", rules.NAME),),
)

REGISTERED_SUPPLIERS = Dataset(
    "registered_suppliers",
    (
        Field("nombre_proveedor", "Nombre"),
        Field("id_proveedor", "NIT"),
        Field("tipo_empresa", "Tipo Empresa"),
        Field("id_representante_legal", "Num Doc Representante legal"),
        Field("nombre_representante_legal", "Nombre Representante Legal"),
        Field("fecha_creacion", "Fecha Creación", rules.MONTH_FIRST_DATE),
    ),
    partition_by=("fecha_anio_creacion",),
    derived=(
        DerivedField(
            "fecha_anio_creacion", IntegerType(), lambda: F.year("fecha_creacion")
        ),
    ),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        PROCESSES,
        ANNUAL_PLAN,
        OFFERS,
        REGISTRY,
        EXPOSED_PERSONS,
        SENSITIVE_POSTS,
        UNFINISHED_WORKS,
        FISCAL_LIABILITIES,
        CANCELLED_CONTRACTS,
        DELIVERIES,
        SANCTIONS,
        STORE_ORDERS,
        REGISTERED_SUPPLIERS,
    )
}
