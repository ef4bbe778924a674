"""Pick-ticket queries over the warehouse export folder listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import tickets as ops
from mercato.operators.export import ticket_json
from mercato.sources.store import Store


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).pick_ticket_files


def drop_file_classes(spark: SparkSession, base: str) -> DataFrame:
    return ops.classify_drop_files(_listing(spark, base)).select(
        "file_name", "kind", "disposition"
    )


def ticket_records(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_records(_listing(spark, base))


def ticket_headers(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_headers(_listing(spark, base))


def ticket_headers_quote_aware(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_headers(_listing(spark, base), quote_aware=True)


def ticket_details(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_details(_listing(spark, base))


def ticket_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_rejects(_listing(spark, base))


def pick_tickets(spark: SparkSession, base: str) -> DataFrame:
    return ops.assemble_pick_tickets(_listing(spark, base))


def ticket_json_export(spark: SparkSession, base: str) -> DataFrame:
    return ticket_json(ops.assemble_pick_tickets(_listing(spark, base)))


def ticket_file_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_file_summary(_listing(spark, base))


# Reference SQL (DuckDB dialect) over the folder-listing view. DuckDB lists
# are one-based, so field i of the warehouse format is fields[i + 1].

# Unicode White_Space characters trimmed from both ends of a ticket file.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DROP_FILE_CLASSES_SQL = """
SELECT file_name,
       CASE WHEN contains(file_name, 'PT_WSI') THEN 'ticket' ELSE 'marker' END AS kind,
       CASE WHEN contains(file_name, 'PT_WSI') THEN 'archive' ELSE 'delete' END AS disposition
FROM pick_ticket_files
WHERE NOT is_dir AND (contains(file_name, 'PT_WSI') OR contains(file_name, 'PT_NO_UPDATE'))
"""

TICKET_RECORDS_SQL = f"""
WITH files AS (
    SELECT p.file_name,
           regexp_replace(regexp_replace(p.content, '^\\x{{FEFF}}', ''),
                          '^{_WS}+|{_WS}+$', '', 'g') AS text
    FROM pick_ticket_files p
    JOIN ({DROP_FILE_CLASSES_SQL}) c ON c.file_name = p.file_name AND c.kind = 'ticket'
),
parts AS (SELECT file_name, string_split(text, chr(10)) AS recs FROM files WHERE text <> ''),
recs AS (
    SELECT file_name, unnest(generate_series(1, len(recs))) AS record_no, unnest(recs) AS record
    FROM parts
)
SELECT file_name, CAST(record_no AS INTEGER) AS record_no,
       string_split(record, ',')[1] AS record_type,
       CASE WHEN len(string_split(record, ',')) >= 3 THEN string_split(record, ',')[3] END AS ticket,
       string_split(record, ',') AS fields
FROM recs
"""


def _int_sql(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({x}, '[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*') "
        rf"THEN TRY_CAST(regexp_replace({x}, '[\t\n\x0B\f\r ]', '', 'g') AS INTEGER) END"
    )


def _party_sql(start: int) -> str:
    f = [f"fields[{start + 1 + i}]" for i in range(6)]
    return (
        f"{{'name': replace({f[0]}, '\"', ''), 'street': replace({f[1]}, '\"', ''), "
        f"'city': replace({f[2]}, '\"', ''), 'state': {f[3]}, 'country': {f[4]}, 'zip': {f[5]}}}"
    )


_DATE_SQL = (
    "CASE WHEN regexp_full_match(fields[6], '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(fields[6], '%m/%d/%Y') AS DATE) END"
)

TICKET_HEADERS_SQL = f"""
SELECT file_name, record_no, ticket, fields[4] AS order_number, {_DATE_SQL} AS order_date,
       {_party_sql(12)} AS customer, {_party_sql(19)} AS recipient,
       fields[33] AS shipping_method
FROM ({TICKET_RECORDS_SQL}) WHERE record_type = 'PTH' AND len(fields) >= 33
"""

TICKET_DETAILS_SQL = f"""
SELECT file_name, record_no, ticket, {_int_sql("fields[4]")} AS line_number,
       fields[6] AS sku, {_int_sql("fields[11]")} AS units
FROM ({TICKET_RECORDS_SQL}) WHERE record_type = 'PTD' AND len(fields) >= 11
"""

TICKET_REJECTS_SQL = f"""
WITH r AS ({TICKET_RECORDS_SQL}),
h AS ({TICKET_HEADERS_SQL}),
d AS ({TICKET_DETAILS_SQL})
SELECT r.file_name, r.record_no,
       CASE WHEN len(r.fields) < 3 THEN 'short_record'
            WHEN r.record_type = 'PTH' AND len(r.fields) < 33 THEN 'short_header'
            WHEN r.record_type = 'PTD' AND len(r.fields) < 11 THEN 'short_detail'
            WHEN h.record_no IS NOT NULL AND h.order_date IS NULL THEN 'bad_date'
            WHEN d.record_no IS NOT NULL AND (d.line_number IS NULL OR d.units IS NULL)
                 THEN 'bad_integer' END AS reason
FROM r
LEFT JOIN h ON h.file_name = r.file_name AND h.record_no = r.record_no
LEFT JOIN d ON d.file_name = r.file_name AND d.record_no = r.record_no
WHERE reason IS NOT NULL
"""

PICK_TICKETS_SQL = f"""
WITH r AS ({TICKET_RECORDS_SQL}),
rej AS ({TICKET_REJECTS_SQL}),
h AS ({TICKET_HEADERS_SQL}),
d AS ({TICKET_DETAILS_SQL}),
t AS (
    SELECT DISTINCT file_name, ticket FROM r
    WHERE ticket IS NOT NULL AND file_name NOT IN (SELECT file_name FROM rej)
),
last_h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, ticket ORDER BY record_no DESC) AS rn
        FROM h) WHERE rn = 1
),
lines AS (
    SELECT file_name, ticket,
           list({{'line_number': line_number, 'sku': sku, 'units': units}} ORDER BY record_no)
             AS line_items
    FROM d GROUP BY file_name, ticket
)
SELECT t.file_name, t.ticket AS pick_ticket_number, lh.order_number,
       CASE WHEN lh.record_no IS NULL THEN 0 ELSE 1 END AS store,
       lh.customer, lh.recipient, lh.shipping_method,
       COALESCE(CAST(lh.order_date AS TIMESTAMP), TIMESTAMP '0001-01-01 00:00:00') AS order_date,
       1 AS channel,
       COALESCE(l.line_items, []) AS line_items
FROM t
LEFT JOIN last_h lh ON lh.file_name = t.file_name AND lh.ticket = t.ticket
LEFT JOIN lines l ON l.file_name = t.file_name AND l.ticket = t.ticket
"""

TICKET_FILE_SUMMARY_SQL = f"""
WITH c AS ({DROP_FILE_CLASSES_SQL}),
r AS ({TICKET_RECORDS_SQL}),
rej AS ({TICKET_REJECTS_SQL})
SELECT c.file_name,
       (SELECT COUNT(*) FROM r WHERE r.file_name = c.file_name) AS records,
       (SELECT COUNT(DISTINCT ticket) FROM r WHERE r.file_name = c.file_name) AS tickets,
       (SELECT COUNT(*) FROM r WHERE r.file_name = c.file_name AND r.record_type = 'PTH') AS headers,
       (SELECT COUNT(*) FROM r WHERE r.file_name = c.file_name AND r.record_type = 'PTD') AS details,
       (SELECT COUNT(*) FROM rej WHERE rej.file_name = c.file_name) AS rejects,
       (SELECT COUNT(*) FROM rej WHERE rej.file_name = c.file_name) > 0 AS withheld
FROM c WHERE c.kind = 'ticket'
"""
