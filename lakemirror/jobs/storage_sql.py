"""DuckDB SQL reference queries for :mod:`lakemirror.jobs.storage`."""

from lakemirror.jobs import terms_sql as t

FILE_OWNERS = f"""
with holders as materialized (
    select table_id, partition_id, rtrim(p.location, '/') place
    from {t.PARTITIONS} p join catalog_tables c using (db, tbl) where len(partition_keys) > 0 and {t.is_valid_partition("p", "c")})
select table_id, path, first(partition_id order by length(place) desc, partition_id desc) partition_id, size,
    count(*) n_holders
from holders join {t.DATA_FILES} on starts_with(path, place || '/') group by table_id, path, size
"""

_DECODED_VALUE = t.array_join(
    """list_transform(regexp_extract_all(substr(segment, strpos(segment, '=') + 1), '(?s)%[0-7][0-9a-fA-F]|.'),
        lambda piece: if(length(piece) = 3, chr(try_cast('0x' || piece[2:] as int)), piece))""",
    "",
)

DISCOVERED_PARTITIONS = f"""
with uncovered as (
    select table_id, db, tbl, partition_keys, size,
        string_split({t.relative("c.location", "path")}, '/')[:-2][:len(partition_keys)] segments
    from catalog_tables c join {t.DATA_FILES} on {t.is_under("c.location", "path")}
    where {t.is_supported("c")} and len(partition_keys) > 0 and not exists (
        from catalog_partitions p where p.db = c.db and p.tbl = c.tbl and {t.is_under("p.location", "path")})),
found as (
    select table_id, db, tbl, segments, list_transform(segments, lambda segment: {_DECODED_VALUE}) vals,
        count(*) n_files, sum(size)::bigint n_bytes
    from uncovered
    where list_transform(segments, lambda s: lower(regexp_extract(s, '(?s)^([^=]*=).', 1)))
        = list_transform(partition_keys, lambda k: lower(k.name) || '=')
    group by table_id, db, tbl, segments)
select table_id, {t.array_join("segments", "/")} rel_location, {t.array_join("vals", "/")} spec,
    case when {t.has_default_marker("vals")} then 'default_value'
        when exists (from catalog_partitions p where p.db = f.db and p.tbl = f.tbl and p.vals = f.vals) then 'elsewhere'
        else 'new' end status, n_files, n_bytes
from found f
"""

DEFAULT_PARTITIONS = f"""
select partition_id, db, tbl,
    list_position(list_transform(vals, lambda v: upper(v)), '__HIVE_DEFAULT_PARTITION__') first_pos,
    count(path) n_files, coalesce(sum(size), 0)::bigint n_bytes
from {t.PARTITIONS} left join {t.DATA_FILES} on {t.is_under("location", "path")}
where {t.has_default_marker("vals")} group by partition_id, db, tbl, vals
"""

ORPHAN_STORAGE = f"""
with places as (select location from catalog_tables union select location from catalog_partitions)
select {t.parent_directory("path")} directory, count(*) n_files, sum(size)::bigint n_bytes, max(modified) last_modified
from {t.DATA_FILES} where not exists (from places where {t.is_under("location", "path")}) group by 1
"""

SHARED_STORAGE_GROUPS = f"""
with recursive claims as (
    select table_id, location from catalog_tables
    union select table_id, p.location from catalog_partitions p join catalog_tables using (db, tbl)),
pairs as (
    select distinct x.table_id a, c.table_id b
    from claims x join catalog_tables c on {t.relative("c.location", "x.location")} is not null),
links as (select a, b from pairs union select b, a from pairs),
reached(table_id, other) as (
    select table_id, table_id from catalog_tables union select table_id, b from reached join links on other = a)
select table_id, min(other) group_id, count(*) over (partition by min(other)) group_size from reached group by table_id
"""

SHARED_ROOTS = f"""
with split as (select db, string_split(rtrim({t.warehouse_url("location")}, '/'), '/') segments from catalog_tables),
prefixes as (
    select db, array_to_string(segments[:3], '/') store, array_to_string(segments[:n], '/') root_url, count(*) n_tables
    from split, unnest(range(3, len(segments) + 1)) u(n) group by all)
select * from prefixes
qualify row_number() over (partition by db, store order by n_tables desc, length(root_url) desc) = 1
"""

STORAGE_ROLLUP = f"""
with files as (
    select db, tbl, size, coalesce({t.file_format("m")}, 'NONE') file_format
    from {t.MIRROR_FILES} left join mirror_tables m using (db, tbl))
select case when db is null then 'all' when file_format is null then 'db' else 'format' end grain, db, file_format,
    count(distinct (db, tbl)) n_tables, count(*) n_files, coalesce(sum(size), 0)::bigint n_bytes
from files group by rollup (db, file_format)
"""

# Exact file sizes per table, for checking the approximate quantiles from file_size_quantiles.
FILE_SIZES = f"select db, tbl, list(size) sizes from {t.MIRROR_FILES} group by db, tbl"
