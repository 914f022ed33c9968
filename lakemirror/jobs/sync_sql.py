"""DuckDB SQL reference queries for the results of :mod:`lakemirror.jobs.sync`."""

from lakemirror.jobs import terms_sql as t
from lakemirror.jobs.drift_sql import MISBOUND_COLUMNS, STALE_DIRECTORIES, TABLE_DRIFT

_SOURCE_CTES = f"""
synced as (select * from catalog_tables c where {t.IN_SCOPE} and {t.is_supported("c")}),
valid as (
    select db, tbl, partition_id, vals, p.location, {t.relative("c.location", "p.location")} rel_location
    from {t.PARTITIONS} p join synced c using (db, tbl) where len(partition_keys) > 0 and {t.is_valid_partition("p", "c")}),
winners as (select * from valid qualify partition_id = max(partition_id) over (partition by db, tbl, vals))"""

_STALE_CTE = f"stale as (select db, tbl, rel_dir rel_location from ({STALE_DIRECTORIES}) semi join synced using (db, tbl))"

INITIAL_SYNC = f"""
with {_SOURCE_CTES},
places as (
    select db, tbl, location from winners union select db, tbl, location from synced where len(partition_keys) = 0),
files as (select distinct db, tbl, path, size from places join {t.DATA_FILES} on {t.is_under("location", "path")}),
file_totals as (select db, tbl, count(*) n_files, sum(size)::bigint n_bytes from files group by all),
partition_totals as (select db, tbl, count(*) n_partitions from winners group by all)
select db, tbl, {t.target_namespace("db")} target_namespace, 'lake__' || replace(tbl, ' ', '') root_name,
    {t.file_format("c")} file_format, coalesce(n_partitions, 0) n_partitions, coalesce(n_files, 0) n_files,
    coalesce(n_bytes, 0) n_bytes
from synced c left join file_totals using (db, tbl) left join partition_totals using (db, tbl)
"""

REPAIRED_TABLES = f"""
with drifted as (
    select db, tbl from ({TABLE_DRIFT}) where status = 'changed' union select db, tbl from ({MISBOUND_COLUMNS}))
select db, tbl, n_partitions, n_files, n_bytes from ({INITIAL_SYNC}) join drifted using (db, tbl)
"""

SYNCED_PARTITIONS = f"""
with {_SOURCE_CTES}, {_STALE_CTE}
select db, tbl, {t.array_join("vals", "/")} spec, rel_location from (
    select db, tbl, vals, rel_location
    from mirror_partitions anti join stale using (db, tbl, rel_location) anti join winners using (db, tbl, vals)
    union select db, tbl, vals, rel_location from winners)
"""

SYNC_ACTIONS = f"""
with {_SOURCE_CTES}, {_STALE_CTE},
actions as (
    select db, tbl, 1 phase, 'ensure_table' "action", null rel_location, null partition_id from synced
    union all select db, tbl, 2, 'refresh', null, null from synced where len(partition_keys) = 0
    union all select db, tbl, 3, 'drop_partition', rel_location, null from stale
    union all select db, tbl, 4, 'add_partition', rel_location, partition_id from valid)
select db, tbl, row_number() over (partition by db, tbl order by phase, partition_id, rel_location)::int step,
    "action", rel_location, partition_id
from actions
"""

PUBLISHED_SEVERITIES = f"""
with winners as (
    select partition_id, vals, rtrim(p.location, '/') place from {t.PARTITIONS} p join catalog_tables c using (db, tbl)
    where db = 'web' and tbl = 'app_logs' and {t.is_valid_partition("p", "c")}
    qualify partition_id = max(partition_id) over (partition by vals)),
files as (
    select path, vals from winners join {t.DATA_FILES} on starts_with(path, place || '/')
    qualify row_number() over (partition by path order by length(place) desc, partition_id desc) = 1)
select {t.parse_text_as("vals[1]", "date")} dt, {t.json_string("$.severity")} severity, count(*) n_records,
    count(*) filter (path not in (select path from mirror_files where db = 'web' and tbl = 'app_logs')) n_new
from {t.json_objects(t.table_records("web", "app_logs"))} join files using (path) group by 1, 2
"""
