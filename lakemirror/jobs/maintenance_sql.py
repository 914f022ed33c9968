"""DuckDB SQL reference queries for :mod:`lakemirror.jobs.maintenance`."""

from lakemirror.jobs import terms_sql as t


def _count_subquery(relation: str, outer_alias: str) -> str:
    return f"(select count(*) from {relation} x where x.db = {outer_alias}.db and x.tbl = {outer_alias}.tbl)"


def bind_columns(columns: str, offset: str = "0") -> str:
    binding = f"{{'name': col.name, 'type': col.type, 'src_pos': (i + {offset})::int}}"
    return f"coalesce(list_transform({columns}, lambda col, i: {binding}), [])"


def format_bindings(columns: str) -> str:
    return t.array_join(
        f"list_transform({columns}, lambda b: b.name || ':' || b.type || ':' || b.src_pos)",
        ";",
    )


# The columns dropped and added by an alter event, and the result of applying that change to `cols`.
COLUMN_CHANGE = f"""
    {t.names(t.columns_except("old_def.cols", "new_def.cols"))} dropped,
    {bind_columns(t.columns_except("new_def.cols", "old_def.cols"), f"if(dropped = [], {t.size('old_def.cols')}, 0)")} added"""
CHANGED_COLUMNS = f"list_filter(cols, lambda old: not list_contains(dropped, old.name)) || {t.columns_except('added', 'cols')}"

ENSURE_TABLES = f"""
select db, tbl, outcome, location, serde, {format_bindings("cols")} bound_cols,
    {t.array_join(t.names("partition_keys"), ",")} key_names
from (select 'kept' outcome, * from mirror_tables
    union all by name
    select 'created' outcome, * replace ({bind_columns("cols")} as cols)
    from catalog_tables c anti join mirror_tables using (db, tbl) where {t.is_supported("c")})
"""

REPLACE_TABLES = f"""
with created as (
    select * from {t.PENDING_EVENTS} where kind = 'create_table' and {t.is_supported("new_def")}
    qualify seq = max(seq) over (partition by db, tbl))
select db, tbl, if({_count_subquery("mirror_tables", "e")} > 0, 'replaced', 'created') outcome, new_def.location,
    {t.array_join(t.names("new_def.cols"), ",")} col_names, 0::bigint n_partitions, 0::bigint n_files
from created e
union all
select db, tbl, 'kept', location, {t.array_join(t.names("cols"), ",")},
    {_count_subquery(t.MIRROR_PARTITIONS, "m")}, {_count_subquery(t.MIRROR_FILES, "m")}
from mirror_tables m anti join created using (db, tbl)
"""

DROP_TABLES = f"""
with last_word as (
    select * from {t.PENDING_EVENTS} where kind in ('create_table', 'drop_table')
    qualify seq = max(seq) over (partition by db, tbl))
select db, tbl, seq, m.location is not null was_mirrored,
    {_count_subquery(t.MIRROR_PARTITIONS, "e")} n_partitions, {_count_subquery(t.MIRROR_FILES, "e")} n_files,
    case when was_mirrored and shared_root is null then 'lake__' || replace(tbl, ' ', '') end dropped_root
from last_word e left join mirror_tables m using (db, tbl) where kind = 'drop_table'
"""

APPLY_COLUMN_CHANGES = f"""
with recursive changes as (
    select db, tbl, row_number() over (partition by db, tbl order by seq) n, {COLUMN_CHANGE}
    from {t.PENDING_EVENTS} where kind = 'alter_table' and old_def is not null and old_db = db and old_tbl = tbl),
states as (
    select db, tbl, 0::bigint n, cols from mirror_tables
    union all select s.db, s.tbl, c.n, {CHANGED_COLUMNS}
    from states s join changes c on c.db = s.db and c.tbl = s.tbl and c.n = s.n + 1),
final as (select * from states qualify n = max(n) over (partition by db, tbl))
select db, tbl, pos::int pos, col.name column_name, col.type column_type, col.src_pos,
    count(*) over (partition by db, tbl, col.src_pos) > 1 clash
from final, unnest(cols) with ordinality u(col, pos)
"""

ADD_PARTITIONS = f"""
with winners as (
    select db, tbl, coalesce(p.vals, []) vals, {t.relative("new_def.location", "p.location")} rel_location
    from {t.PENDING_EVENTS}, unnest(partition_list) with ordinality u(p, pos)
    where kind = 'add_partition' and {t.is_supported("new_def")} and {t.is_valid_partition("p", "new_def")}
    qualify row_number() over (partition by db, tbl, vals order by seq desc, pos desc) = 1)
select db, tbl, {t.array_join("vals", "/")} spec, rel_location, outcome from (
    select *, 'updated' outcome from winners semi join mirror_partitions using (db, tbl, vals)
    union all by name select *, 'inserted' outcome from winners anti join mirror_partitions using (db, tbl, vals)
    union all by name select *, 'kept' outcome from {t.MIRROR_PARTITIONS} anti join winners using (db, tbl, vals))
"""

TOUCH_PARTITIONS = f"""
with touched as (
    select db, tbl, seq, old_partition.location, {t.relative("new_def.location", "old_partition.location")} rel_location
    from {t.PENDING_EVENTS}
    where kind = 'alter_partition' and {t.is_supported("new_def")} and {t.is_valid_partition("old_partition", "new_def")}
    qualify seq = max(seq) over (partition by db, tbl, rel_location)),
claims as (
    select db, tbl, rel_location, seq, f.* from touched join {t.DATA_FILES} f on {t.is_under("location", "path")}
    union all by name from {t.MIRROR_FILES} anti join touched using (db, tbl, rel_location))
select db, tbl, rel_location, path, size, modified,
    not exists (from mirror_files m where m.db = x.db and m.tbl = x.tbl and m.path = x.path) is_new
from claims x
qualify seq is not null
    and row_number() over (partition by db, tbl, path order by length(rel_location) desc, seq desc) = 1
"""

DROP_PARTITIONS = f"""
with dropped as (
    select db, tbl, {t.relative("new_def.location", "p.location")} rel_location
    from {t.PENDING_EVENTS}, unnest(partition_list) u(p) where kind = 'drop_partition')
select db, tbl, {t.array_join("vals", "/")} spec, rel_location, count(path) n_files
from (from {t.MIRROR_PARTITIONS} anti join dropped using (db, tbl, rel_location))
    left join {t.MIRROR_FILES} using (db, tbl, rel_location)
group by db, tbl, vals, rel_location
"""

REFRESHED_MANIFEST = f"""
with unkeyed as (select db, tbl, location from mirror_tables where len(partition_keys) = 0)
select db, tbl, path, rel_location, size, modified from {t.MIRROR_FILES} anti join unkeyed using (db, tbl)
union all
select db, tbl, path, null, size, modified from unkeyed join {t.DATA_FILES} on {t.is_under("location", "path")}
"""
