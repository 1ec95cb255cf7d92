"""Brute-force DuckDB SQL for the reports: all-pairs joins, transitive closures, single windows."""

from tenderlens.cleaning.sql import (
    TYPED_CANCELLED_CONTRACTS,
    TYPED_DELIVERIES,
    TYPED_EXPOSED_PERSONS,
    TYPED_OFFERS,
    TYPED_PROCESSES,
    TYPED_REGISTRY,
    TYPED_SANCTIONS,
    number,
)
from tenderlens.indicators.sql import (
    AWARD_GROUPS,
    CURRENT_PROCESSES,
    OFFER_PAIRS,
    VALID_SUPPLIER_FILTER,
    RUN_DATE,
    WATCHLIST,
)

_REGISTRY = f"SELECT * FROM ({TYPED_REGISTRY}) WHERE fecha_corte_datos = {RUN_DATE}"
_BIDS = f"SELECT * FROM ({TYPED_OFFERS}) WHERE id_proceso_compra IS NOT NULL AND {VALID_SUPPLIER_FILTER}"

DEDUPLICATED_PROCESSES = f"""
    SELECT id_proceso, id_portafolio, id_nit_entidad, id_nit_proveedor, nombre_proveedor,
           fecha_publicacion, fecha_actualizacion, monto_precio_base, monto_total_adjudicado,
           source_rows
    FROM ({CURRENT_PROCESSES})
"""

CONCENTRATION_RANKING = f"""
    SELECT row_number() OVER (ORDER BY awards DESC, amount DESC, id_nit_entidad, id_nit_proveedor,
                                       publication_year) AS position, *
    FROM ({AWARD_GROUPS}) WHERE awards >= 3
"""

SPLIT_PURCHASES = f"""
    WITH won AS MATERIALIZED (SELECT * FROM ({CURRENT_PROCESSES}) WHERE {VALID_SUPPLIER_FILTER})
    SELECT id_nit_entidad, id_nit_proveedor, id_codigo_categoria, days.fecha_publicacion,
           count(*) AS awards, sum(monto_precio_base)::DECIMAL(30, 3) AS amount
    FROM (SELECT DISTINCT id_nit_entidad, id_nit_proveedor, id_codigo_categoria, fecha_publicacion
          FROM won) days
    JOIN won USING (id_nit_entidad, id_nit_proveedor, id_codigo_categoria)
    WHERE days.fecha_publicacion - won.fecha_publicacion BETWEEN 0 AND 29
    GROUP BY ALL HAVING awards >= 3
"""

CANCELLATIONS_PER_REPRESENTATIVE = f"""
    SELECT id_nit_rep_legal, count(*) AS row_count, count(DISTINCT id_contrato) AS contracts,
           count(DISTINCT nullif(id_proveedor, 'No Definido')) AS suppliers,
           sum(monto_contrato)::DECIMAL(30, 3) AS amount,
           sum(DISTINCT monto_contrato)::DECIMAL(30, 3) AS distinct_amount,
           max(fecha_firma) AS last_signed
    FROM ({TYPED_CANCELLED_CONTRACTS}) WHERE id_nit_rep_legal != 'No Definido' GROUP BY ALL
"""

OFFER_RANKING = f"""
    SELECT id_proceso_compra,
           (row_number() OVER (purchase ORDER BY monto_oferta, fecha_registro_oferta, id_oferta,
                               id_nit_proveedor, nombre_proveedor))::INTEGER AS position,
           id_oferta, id_nit_proveedor, nombre_proveedor, fecha_registro_oferta, monto_oferta,
           (monto_oferta - min(monto_oferta) OVER purchase)::DECIMAL(30, 3) AS above_lowest
    FROM ({TYPED_OFFERS}) WHERE id_proceso_compra IS NOT NULL
    WINDOW purchase AS (PARTITION BY id_proceso_compra)
"""

LOWEST_OFFERS = f"""
    SELECT * EXCLUDE (position, above_lowest) FROM ({OFFER_RANKING})
    JOIN (SELECT id_proceso_compra, count(*) AS offer_rows,
                 count(DISTINCT id_nit_proveedor) FILTER ({VALID_SUPPLIER_FILTER}) AS bidders
          FROM ({TYPED_OFFERS}) GROUP BY ALL) USING (id_proceso_compra)
    WHERE position = 1
"""

SINGLE_BID_SHARE = f"""
    SELECT id_nit_entidad, count(*) AS purchases,
           count(*) FILTER (bidders = 1) AS single_bid_purchases,
           single_bid_purchases / purchases AS single_bid_share
    FROM (SELECT id_nit_entidad, id_proceso_compra, count(DISTINCT id_nit_proveedor) AS bidders
          FROM ({_BIDS}) GROUP BY ALL)
    GROUP BY id_nit_entidad
"""

CO_BIDDING_PAIRS = f"""
    WITH bids AS (
        SELECT DISTINCT id_proceso_compra, id_nit_proveedor AS supplier,
               EXISTS (SELECT 1 FROM ({TYPED_PROCESSES}) p
                       WHERE p.id_portafolio = o.id_proceso_compra
                         AND p.id_nit_proveedor = o.id_nit_proveedor) AS won
        FROM ({_BIDS}) o)
    SELECT a.supplier AS supplier_a, b.supplier AS supplier_b, count(*) AS shared_purchases,
           count(*) FILTER (a.won) AS wins_a, count(*) FILTER (b.won) AS wins_b
    FROM bids a JOIN bids b USING (id_proceso_compra)
    WHERE a.supplier < b.supplier GROUP BY ALL HAVING count(*) >= 3
"""

RELATED_BIDDERS = f"""
    SELECT id_proceso_compra, id_nit_rep_leg, count(DISTINCT id_nit_proveedor) AS bidders,
           string_agg(DISTINCT id_nit_proveedor, ',' ORDER BY id_nit_proveedor) AS bidder_ids
    FROM ({_BIDS})
    JOIN (SELECT id_nit_rep_leg, unnest([id_nit_empresa, id_empresa]) AS id_nit_proveedor
          FROM ({_REGISTRY})) USING (id_nit_proveedor)
    WHERE id_nit_rep_leg != 'No Definido' GROUP BY ALL HAVING bidders >= 2
"""

COSTLY_OFFER_CASES = f"""
    SELECT * EXCLUDE (monto_precio_base, costly),
           (monto_total_adjudicado - monto_oferta)::DECIMAL(30, 3) AS excess
    FROM ({OFFER_PAIRS}) WHERE costly
"""

INACTIVE_SUPPLIER_CASES = f"""
    SELECT id_proceso, id_nit_proveedor,
           if(min(matched) = max(matched), min(matched), 'both') AS matched_by, fecha_publicacion,
           max(r.fecha_cancelacion) AS fecha_cancelacion,
           fecha_publicacion > max(r.fecha_cancelacion) AS published_after, monto_precio_base
    FROM ({CURRENT_PROCESSES})
    JOIN (SELECT unnest([id_nit_empresa, id_empresa]) AS id_nit_proveedor,
                 unnest(['nit', 'identification']) AS matched, fecha_cancelacion
          FROM ({_REGISTRY}) WHERE tipo_estado_matricula = 'CANCELADA') r USING (id_nit_proveedor)
    GROUP BY id_proceso, id_nit_proveedor, fecha_publicacion, monto_precio_base
"""

DELIVERY_SHORTFALL_CASES = f"""
    SELECT short.*, id_proceso, id_nit_proveedor
    FROM (SELECT id_contrato, count(*) AS delivery_rows,
                 count(*) FILTER (missing > 0) AS short_rows,
                 (sum(missing) FILTER (missing > 0))::DECIMAL(30, 3) AS missing_quantity
          FROM (SELECT id_contrato, {number("cant_recibir")} - {number("cant_recibida")} AS missing
                FROM ({TYPED_DELIVERIES}))
          WHERE id_contrato IS NOT NULL GROUP BY ALL HAVING short_rows > 0) short
    LEFT JOIN ({CURRENT_PROCESSES}) ON id_contrato[12:19] = nullif(id_proceso[9:16], '')
    QUALIFY row_number() OVER (PARTITION BY id_contrato ORDER BY id_proceso) = 1
"""

UNREGISTERED_SUPPLIERS = f"""
    SELECT id_nit_proveedor, count(*) AS awards, sum(monto_precio_base)::DECIMAL(30, 3) AS amount
    FROM ({CURRENT_PROCESSES})
    ANTI JOIN (SELECT unnest([id_nit_empresa, id_empresa]) AS id_nit_proveedor FROM ({_REGISTRY}))
    USING (id_nit_proveedor)
    WHERE {VALID_SUPPLIER_FILTER} GROUP BY ALL
"""

AWARDS_DURING_OFFICE = f"""
    SELECT id_proceso, id_nit_proveedor, id_nit_entidad, fecha_publicacion, monto_precio_base,
           count(*) AS terms, min(first_day) AS in_office_since
    FROM ({CURRENT_PROCESSES})
    JOIN (SELECT DISTINCT id_nit_pep, fecha_vinculacion::DATE AS first_day,
                 fecha_desvinculacion::DATE AS last_day
          FROM ({TYPED_EXPOSED_PERSONS}) WHERE fecha_corte_datos = {RUN_DATE})
    ON id_nit_pep = id_nit_proveedor AND fecha_publicacion >= first_day
       AND (last_day IS NULL OR fecha_publicacion <= last_day)
    GROUP BY ALL
"""


def _flag_sql(list_name: str, column: str) -> str:
    watchlist_query = (
        f"SELECT match_value FROM watchlist WHERE list_name = '{list_name}'"
    )
    return f"({column} IN ({watchlist_query})) IS TRUE AS flag_{list_name}"


_FLAGGED = f"""
    WITH watchlist AS MATERIALIZED ({WATCHLIST})
    SELECT *, list_sum([*COLUMNS('^flag_')]::INTEGER[])::INTEGER AS flag_count
    FROM (SELECT id_proceso, id_nit_entidad, id_nit_proveedor, publication_year, monto_precio_base,
                 {_flag_sql("inactive", "id_nit_proveedor")}, {_flag_sql("exposed", "id_nit_proveedor")},
                 {_flag_sql("post", "id_nit_proveedor")}, {_flag_sql("cancelled", "id_nit_proveedor")},
                 {_flag_sql("fined", "nombre_proveedor")}, {_flag_sql("works", "nombre_proveedor")},
                 {_flag_sql("fiscal", "nombre_proveedor")},
                 count(*) OVER (PARTITION BY id_nit_entidad, id_nit_proveedor, publication_year)
                     >= 3 AS flag_concentration
          FROM ({CURRENT_PROCESSES}) WHERE {VALID_SUPPLIER_FILTER})
"""

PROCESS_FLAGS = f"SELECT * EXCLUDE (publication_year) FROM ({_FLAGGED})"

SUPPLIER_PROFILES = f"""
    SELECT id_nit_proveedor, count(*) AS awards, count(DISTINCT id_nit_entidad) AS buyers,
           sum(monto_precio_base)::DECIMAL(30, 3) AS amount,
           count(*) FILTER (flag_count > 0) AS flagged_awards,
           (sum(monto_precio_base) FILTER (flag_count > 0))::DECIMAL(30, 3) AS flagged_amount,
           list_sum([max(flag_inactive), max(flag_exposed), max(flag_post), max(flag_cancelled),
                     max(flag_fined), max(flag_works), max(flag_fiscal),
                     max(flag_concentration)]::INTEGER[])::INTEGER AS risk_kinds
    FROM ({_FLAGGED}) GROUP BY id_nit_proveedor
"""

BUYER_ROLLUP = f"""
    SELECT CASE grouping(id_nit_entidad, publication_year)
                WHEN 0 THEN 'buyer_year' WHEN 1 THEN 'buyer' ELSE 'total' END AS level,
           id_nit_entidad, publication_year, count(*) AS awards,
           count(DISTINCT id_nit_proveedor) AS suppliers,
           count(*) FILTER (flag_count > 0) AS flagged_awards,
           try_cast(sum(monto_precio_base) AS DECIMAL(30, 3)) AS amount,
           try_cast(sum(monto_precio_base) FILTER (flag_count > 0) AS DECIMAL(30, 3))
               AS flagged_amount
    FROM ({_FLAGGED}) GROUP BY ROLLUP (id_nit_entidad, publication_year)
"""


def _normalize_name_sql(column: str) -> str:
    return f"regexp_replace(translate({column}, 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[^A-Z0-9]', '', 'g')"


NEAR_NAMES = f"""
    SELECT list_name, supplier_name, listed_name,
           levenshtein(s.folded, l.folded)::INTEGER AS distance
    FROM (SELECT DISTINCT nombre_proveedor AS supplier_name, {_normalize_name_sql("nombre_proveedor")} AS folded
          FROM ({TYPED_PROCESSES})) s
    JOIN (SELECT list_name, match_value AS listed_name, {_normalize_name_sql("match_value")} AS folded
          FROM ({WATCHLIST}) WHERE match_kind = 'name') l
    ON length(s.folded) BETWEEN length(l.folded) - 1 AND length(l.folded) + 1
    WHERE supplier_name != listed_name AND least(length(s.folded), length(l.folded)) >= 8
      AND distance <= 1
"""

_ARCS = f"""
    SELECT DISTINCT unnest([id_nit_empresa, id_nit_rep_leg]) AS node,
           unnest([id_nit_rep_leg, id_nit_empresa]) AS neighbour
    FROM ({TYPED_REGISTRY})
    WHERE id_nit_empresa != 'No Definido' AND id_nit_rep_leg != 'No Definido'
"""

COMPANY_GROUPS = f"""
    WITH RECURSIVE arcs AS MATERIALIZED ({_ARCS}),
    reach (party_id, other) AS (
        SELECT node, node FROM arcs
        UNION SELECT party_id, neighbour FROM reach JOIN arcs ON node = other)
    SELECT party_id, min(other) AS group_id, count(DISTINCT other) AS group_size
    FROM reach GROUP BY party_id
"""

GROUP_CONCENTRATION = f"""
    SELECT id_nit_entidad, group_id, publication_year, count(*) AS suppliers,
           sum(a.awards)::BIGINT AS awards, sum(amount)::DECIMAL(30, 3) AS amount,
           max(a.awards) < 3 AS hidden
    FROM ({AWARD_GROUPS}) a JOIN ({COMPANY_GROUPS}) ON party_id = id_nit_proveedor
    GROUP BY ALL HAVING count(*) > 1 AND sum(a.awards) >= 3
"""

HOPS_TO_CANCELLED = f"""
    WITH RECURSIVE arcs AS MATERIALIZED ({_ARCS}),
    walks (party_id, path) AS (
        SELECT node, [node] FROM arcs
        WHERE node IN (SELECT id_proveedor FROM ({TYPED_CANCELLED_CONTRACTS}))
        UNION SELECT neighbour, list_append(path, neighbour) FROM walks JOIN arcs ON node = party_id
        WHERE NOT list_contains(path, neighbour))
    SELECT party_id, (len(path) - 1)::INTEGER AS hops, path[1] AS nearest_source FROM walks
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY hops, nearest_source) = 1
"""

DELIVERY_DELAYS = f"""
    WITH owners AS (
        SELECT nullif(id_proceso[9:16], '') AS serial,
               if({VALID_SUPPLIER_FILTER}, id_nit_proveedor, NULL) AS id_nit_proveedor
        FROM ({CURRENT_PROCESSES})
        QUALIFY row_number() OVER (PARTITION BY serial ORDER BY id_proceso) = 1),
    due AS (
        SELECT id_contrato,
               if(fecha_entrega_real::DATE <= {RUN_DATE},
                  fecha_entrega_real::DATE - fecha_entrega_esperada::DATE, NULL) AS delay
        FROM ({TYPED_DELIVERIES}) WHERE fecha_entrega_esperada::DATE < {RUN_DATE})
    SELECT id_nit_proveedor, count(*) AS due_rows, count(*) - count(delay) AS unconfirmed_rows,
           count(*) FILTER (delay > 0) AS late_rows,
           count(DISTINCT id_contrato) FILTER (delay > 0) AS late_contracts,
           sum(delay) FILTER (delay > 0) / late_rows AS mean_days_late,
           (max(delay) FILTER (delay > 0))::INTEGER AS max_days_late
    FROM due LEFT JOIN owners ON serial = id_contrato[12:19] GROUP BY id_nit_proveedor
"""


def _referential_integrity_sql(
    dataset: str, source_query: str, foreign_key: str, parent_key: str
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, count(*) AS total_rows,
               count(*) - count(link) AS keyless_rows,
               count(link) FILTER (processes = 0) AS orphan_rows,
               count(*) FILTER (processes = 1) AS linked_rows,
               count(*) FILTER (processes > 1) AS ambiguous_rows,
               count(DISTINCT link) FILTER (processes = 0) AS orphan_keys
        FROM (SELECT link, (SELECT count(DISTINCT [id_proceso]) FROM ({TYPED_PROCESSES})
                            WHERE {parent_key} = link) AS processes
              FROM (SELECT nullif({foreign_key}, '') AS link FROM ({source_query})))
    """


EXPORT_LINKS = " UNION ALL ".join(
    [
        _referential_integrity_sql(
            "tender_offers", TYPED_OFFERS, "id_proceso_compra", "id_portafolio"
        ),
        _referential_integrity_sql(
            "cancelled_contracts",
            TYPED_CANCELLED_CONTRACTS,
            "id_proceso_compra",
            "id_portafolio",
        ),
        _referential_integrity_sql(
            "supplier_sanctions", TYPED_SANCTIONS, "id_proceso", "id_proceso"
        ),
        _referential_integrity_sql(
            "contract_deliveries",
            TYPED_DELIVERIES,
            "id_contrato[12:19]",
            "id_proceso[9:16]",
        ),
    ]
)
