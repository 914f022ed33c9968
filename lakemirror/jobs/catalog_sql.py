"""DuckDB reference queries for :mod:`lakemirror.jobs.catalog`."""

from lakemirror.jobs import terms_sql as t

SCAN_CATALOG_SNAPSHOT = f"""
select table_id, partition_id, db, tbl, c.location table_location, len(cols)::int n_cols,
    len(partition_keys)::int n_keys, case when vals is not null then {t.array_join("vals", "/")} end spec,
    p.location partition_location
from catalog_tables c left join {t.PARTITIONS} p using (db, tbl)
"""

CLASSIFY_FORMATS = f"""
with found as (
    select table_id, {t.file_format("c")} file_format,
        case when file_format = 'CSV' then serde_params end p,
        case when file_format = 'PARQUET' then lower(props['parquet.compression']) end codec
    from catalog_tables c)
select table_id, file_format, coalesce(p['field.delim'], p['separatorChar']) field_delimiter,
    p['line.delim'] record_delimiter, coalesce(p['escape.delim'], p['escapeChar']) escape_char,
    p['quoteChar'] quote_char,
    case when codec = 'snappy' then true when codec in ('none', 'uncompressed') then false end snappy,
    case when file_format is null then 'unsupported_format'
        when codec is not null and snappy is null then 'unsupported_codec' else 'ok' end status
from found
"""

MAP_DECLARED_TYPES = rf"""
select table_id, pos::int pos, col.name column_name, pos > len(cols) is_key,
    case when upper(col.type) in ('BOOLEAN', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE', 'STRING',
            'CHAR', 'VARCHAR', 'DATE', 'TIMESTAMP', 'BINARY', 'DECIMAL')
            or regexp_full_match(upper(col.type), '(DECIMAL|CHAR|VARCHAR)\([^()]+\)') then upper(col.type)
        when upper(col.type) = 'INTEGER' then 'INT'
        when upper(col.type) = 'DOUBLE PRECISION' then 'DOUBLE'
        when upper(col.type) = 'NUMERIC' then 'DECIMAL' else 'VARIANT' end target_type,
    case when is_key then {t.upper("col.name")} when {t.file_format("c")} = 'CSV' then 'c' || pos
        when {t.file_format("c")} is not null then col.name end source_key
from catalog_tables c, unnest(cols || partition_keys) with ordinality u(col, pos)
"""

REWRITE_LOCATIONS = f"""
select object_kind, object_id, {t.warehouse_url("location")} target_url, target_url is distinct from location changed
from (select 'table' object_kind, table_id object_id, location from catalog_tables
    union select 'partition', partition_id, location from catalog_partitions)
"""

ROUTE_NAMESPACES = f"""
select table_id, db, tbl, {t.target_namespace("db")} target_namespace, {t.namespace_route("db")} route from catalog_tables
"""

RESOLVE_STORAGE_ROOTS = f"""
with placed as (
    select table_id, {t.warehouse_url("location")} target, if({t.namespace_route("db")} = 'default', 'public', lower(db)) space
    from catalog_tables),
roots as (
    select distinct on (space) lower(root_namespace) space, root_id, url
    from storage_roots where lower(root_name) = 'lake_root' order by root_id),
matched as (select *, {t.relative("url", "target")} root_rel_path from placed left join roots using (space))
select table_id, root_id,
    case when url is null then 'no_root' when root_rel_path is null then 'outside' else 'ok' end status, root_rel_path
from matched
"""

VALIDATE_PARTITIONS = f"""
select partition_id, db, tbl,
    if(table_id is null, 'no_table', coalesce({t.partition_error("p", "c")}, 'ok')) status,
    case when status = 'ok' then {t.relative("c.location", "p.location")} end rel_location
from {t.PARTITIONS} p left join catalog_tables c using (db, tbl)
"""

SYNC_READINESS = f"""
with per_table as (
    select table_id, db, not ({t.IN_SCOPE}) excluded, {t.IN_SCOPE} and {t.is_supported("c")} ready,
        count(partition_id) filter (len(partition_keys) > 0) n,
        count(partition_id) filter (len(partition_keys) > 0 and {t.is_valid_partition("p", "c")}) n_valid
    from catalog_tables c left join {t.PARTITIONS} p using (db, tbl) group by all)
select db, count(*) filter (excluded) n_excluded, count(*) filter (not excluded and not ready) n_unsupported,
    count(*) filter (ready) n_ready, sum(if(ready, n_valid, 0))::bigint n_valid,
    sum(if(ready, n - n_valid, 0))::bigint n_rejected, sum(if(ready, ceil(n / 100), 0))::bigint n_batches
from per_table group by db
"""

TARGET_NAME_COLLISIONS = f"""
with targets as (
    select table_id, db, tbl,
        case {t.namespace_route("db")} when 'listed' then {t.upper("db")} when 'quoted' then db
            else 'PUBLIC' end target_namespace,
        {t.upper("replace(tbl, ' ', '')")} target_name
    from catalog_tables)
select *, count(*) over (partition by target_namespace, target_name) n_tables from targets qualify n_tables > 1
"""

UNSAFE_NAMES = f"""
with named as (
    select table_id, db, tbl, (i - 1)::int pos, name,
        case when i = 1 then 'table' when i - 1 <= len(cols) then 'column' else 'partition_key' end "role",
        count(*) over (partition by table_id, i = 1, {t.upper("replace(name, ' ', '')")}) twins
    from catalog_tables, unnest([tbl] || {t.names("cols || partition_keys")}) with ordinality u(name, i))
select table_id, db, tbl, pos, "role", name, {t.escape_identifier("name")} rendered,
    case when not regexp_full_match(replace(name, ' ', ''), '[A-Za-z_][A-Za-z0-9_$]*') then 'not_an_identifier'
        when twins > 1 then 'ambiguous' end problem
from named where problem is not null
"""

SIMILAR_PAIRS = """
with uses as (select distinct table_id, lower(col.name) "name" from catalog_tables, unnest(cols) u(col)),
sized as (select *, count(*) over (partition by table_id) n from uses qualify n >= 5)
select a.table_id table_a, b.table_id table_b, count(*) / (a.n + b.n - count(*)) similarity
from sized a join sized b on a.name = b.name and a.table_id < b.table_id
group by a.table_id, b.table_id, a.n, b.n having 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

SCHEMA_FAMILIES = f"""
with recursive pairs as ({SIMILAR_PAIRS}),
links as (select table_a a, table_b b from pairs union select table_b, table_a from pairs),
reached(table_id, other) as (select a, a from links union select table_id, b from reached join links on other = a),
families as (select table_id, min(other) family_id from reached group by table_id)
select table_id, db, tbl, family_id, count(*) over (partition by family_id) family_size,
    row_number() over (partition by family_id order by created_at nulls last, table_id) = 1 is_oldest
from families join catalog_tables using (table_id)
"""

# Exact counts for checking the partition_key_cardinality estimates.
EXACT_KEY_CARDINALITY = f"""
select table_id, pos::int key_pos, partition_keys[pos].name key_name, count(*) n_partitions,
    count(distinct val) n_values
from catalog_tables join {t.PARTITIONS} using (db, tbl), unnest(vals) with ordinality u(val, pos)
where len(vals) = len(partition_keys) group by all
"""
