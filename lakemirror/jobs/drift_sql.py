"""DuckDB SQL reference queries for :mod:`lakemirror.jobs.drift`."""

from lakemirror.jobs import terms_sql as t

TABLE_DRIFT = f"""
with flags as (
    select db, tbl, 'changed' status,
        rtrim(c.location, '/') is distinct from rtrim(m.location, '/') location_differs,
        {t.file_format("c")} is distinct from {t.file_format("m")} format_differs,
        list_sort({t.names("c.cols")}) != list_sort({t.names("m.cols")}) names_differ,
        exists (from unnest(c.cols) x(a), unnest(m.cols) y(b)
            where a.name = b.name and lower(a.type) != lower(b.type)) types_differ,
        list_transform(c.partition_keys, lambda k: [k.name, lower(k.type)])
            != list_transform(m.partition_keys, lambda k: [k.name, lower(k.type)]) keys_differ
    from catalog_tables c join mirror_tables m using (db, tbl))
select * from flags where location_differs or format_differs or names_differ or types_differ or keys_differ
union all by name select db, tbl, 'missing' status from catalog_tables anti join mirror_tables using (db, tbl)
union all by name select db, tbl, 'extra' status from mirror_tables anti join catalog_tables using (db, tbl)
"""

PARTITION_DRIFT = f"""
with source as (
    select db, tbl, vals, {t.relative("c.location", "p.location")} rel_location
    from {t.PARTITIONS} p join catalog_tables c using (db, tbl)
    where len(partition_keys) > 0 and {t.is_valid_partition("p", "c")}
    qualify partition_id = max(partition_id) over (partition by db, tbl, vals)),
mirrored as (select db, tbl, vals, list(rel_location) places from mirror_partitions group by all)
select db, tbl, count(*) filter (list_contains(places, rel_location)) n_same,
    count(*) filter (not list_contains(places, rel_location)) n_moved,
    count(*) filter (places is null) n_missing, count(*) filter (rel_location is null) n_extra
from source full join mirrored using (db, tbl, vals) group by db, tbl
"""

MANIFEST_DRIFT = f"""
select db, tbl, path, if(o.size is null, 'vanished', 'changed') status, f.size registered_size,
    o.size current_size, o.modified current_modified
from {t.MIRROR_FILES} f left join {t.CURRENT_OBJECTS} o using (path)
where o.size is null or o.size != f.size or o.modified != f.modified
"""

MISBOUND_COLUMNS = f"""
select db, tbl, bound.name column_name, bound.src_pos, pos::int declared_pos,
    case when bound.src_pos > 0 then c.cols[bound.src_pos].name end reads_column
from mirror_tables m join catalog_tables c using (db, tbl), unnest(m.cols) x(bound),
    unnest(c.cols) with ordinality y(declared, pos)
where {t.file_format("m")} = 'CSV' and bound.name = declared.name and pos != bound.src_pos
"""

RELATIVE_FILE_LOCATIONS = f"""
with files as (
    select db, tbl, path, coalesce({t.is_under("location", "path")}, false) is_inside,
        case when is_inside then substr(path, length(rtrim(location, '/')) + 2) end rel_path
    from {t.MIRROR_FILES} join catalog_tables using (db, tbl))
select *, rtrim({t.parent_directory("rel_path")}, '/') rel_dir from files
"""

STALE_DIRECTORIES = f"""
with directories as (
    select db, tbl, {t.relative("location", t.parent_directory("path"))} rel_dir, count(*) n_files, sum(size)::bigint n_bytes
    from {t.MIRROR_FILES} join catalog_tables using (db, tbl) where len(partition_keys) > 0 group by all),
covers as (
    select db, tbl, {t.relative("c.location", "p.location")} cover
    from catalog_partitions p join catalog_tables c using (db, tbl))
select * from directories d
where not exists (from directories o where o.db = d.db and o.tbl = d.tbl and o.rel_dir is null)
    and not exists (from covers c where c.db = d.db and c.tbl = d.tbl and starts_with(d.rel_dir, cover))
"""
