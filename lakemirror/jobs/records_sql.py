"""DuckDB SQL reference queries for :mod:`lakemirror.jobs.records`.

DuckDB normalizes JSON numbers and does not support per-row dialects or precisions, so jobs without a query
here are checked against a character-by-character parser in the tests instead.
"""

from lakemirror.jobs import terms_sql as t

PROJECT_PARTITION_COLUMNS = f"""
with raw as (
    select db, tbl, rel_location, k.name key_name, vals[pos] raw_value, lower(k.type) declared
    from {t.MIRROR_PARTITIONS} join mirror_tables using (db, tbl), unnest(partition_keys) with ordinality u(k, pos))
select * exclude (declared),
    case when declared = 'tinyint' then {t.parse_text_as("raw_value", "tinyint")}
        when declared = 'smallint' then {t.parse_text_as("raw_value", "smallint")}
        when declared in ('int', 'integer') then {t.parse_text_as("raw_value", "int")}
        when declared = 'bigint' then {t.parse_text_as("raw_value", "bigint")} end as_integer,
    case when declared = 'date' then {t.parse_text_as("raw_value", "date")} end as_date,
    case when declared = 'timestamp' then {t.parse_text_as("raw_value", "timestamp")} end as_timestamp,
    case when declared = 'boolean' then {t.parse_text_as("raw_value", "boolean")} end as_boolean
from raw
"""

UNDECLARED_KEYS = f"""
select table_id, record_key, count(*) n_records, count(distinct path) n_files,
    list_contains(list_transform(cols, lambda col: lower(col.name)), lower(record_key)) case_only
from {t.json_objects("file_records")} join catalog_tables c using (db, tbl),
    unnest(list_distinct(json_keys(body))) u(record_key)
where {t.file_format("c")} = 'JSON' and not list_contains({t.names("cols")}, record_key)
group by table_id, record_key, case_only
"""

PROJECT_VARIANT = f"""
select path, record_no,
    case when json_type(body, '$.ctx') in ('OBJECT', 'ARRAY') then lower(json_type(body, '$.ctx'))
        when json_type(body, '$.ctx') != 'NULL' then 'scalar' end ctx_kind,
    {t.json_string("$.ctx.device.os")} device_os,
    {t.parse_text_as("json_extract_string(body, '$.ctx.device.build')", "bigint")} device_build,
    {t.parse_text_as("json_extract_string(body, '$.ctx.retries')", "bigint")} retries,
    case when json_type(body, '$.tags') = 'ARRAY' then json_array_length(body, '$.tags')::int end n_tags,
    {t.json_string("$.tags[0]")} first_tag
from {t.json_objects(t.table_records("web", "app_logs"))}
"""
