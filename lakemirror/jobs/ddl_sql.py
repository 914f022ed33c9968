"""DuckDB reference queries for :mod:`lakemirror.jobs.ddl`."""

from lakemirror.jobs import terms_sql as t


def _location_comment(location: str) -> str:
    return f"' /* TABLE LOCATION = ''' || replace({location}, '*/', '* /') || ''' */;'"


ROOT_STATEMENTS = f"""
with roots as (
    select table_id, 'lake__' || {t.escape_identifier("tbl")} root_name, {t.warehouse_url("location")} url
    from catalog_tables c where {t.is_supported("c")})
select table_id, root_name, 'CREATE STAGE IF NOT EXISTS ' || root_name || ' URL=' || {t.string_literal("url")}
    || chr(10) || 'STORAGE_INTEGRATION=lake_access COMMENT=''Generated with mirror (version=1.0).'';' "statement"
from roots
"""

_ASSIGNMENT = f"{t.escape_identifier('partition_keys[i].name')} || '=' || {t.string_literal('val')}"

ADD_PARTITION_STATEMENTS = f"""
with ranked as (
    select table_id, tbl, c.location, partition_id, partition_keys, vals, {t.is_valid_partition("p", "c")} is_valid,
        {t.relative("c.location", "p.location")} rel_location,
        ceil(row_number() over (partition by table_id order by partition_id) / 100)::int batch_no
    from {t.PARTITIONS} p join catalog_tables c using (db, tbl) where {t.is_supported("c")} and len(partition_keys) > 0),
batches as (
    select table_id, tbl, location, batch_no, count(*) filter (is_valid)::int n_partitions,
        string_agg('PARTITION(' || {t.array_join(f"list_transform(vals, lambda val, i: {_ASSIGNMENT})", ",")}
            || ') LOCATION ' || {t.string_literal("rel_location")}, ', ' order by partition_id) filter (is_valid) clauses
    from ranked group by table_id, tbl, location, batch_no)
select table_id, batch_no, n_partitions, coalesce(
    'ALTER EXTERNAL TABLE ' || {t.escape_identifier("tbl")} || ' ADD ' || clauses || {_location_comment("location")},
    'SELECT NULL /* No partitions to add. */;') "statement"
from batches
"""

DROP_STATEMENTS = f"""
with drops as (select *, {t.escape_identifier("tbl")} "name" from {t.EVENTS} where kind in ('drop_table', 'drop_partition')),
listed as (
    select *, {t.relative("new_def.location", "p.location")} rel_location
    from drops, unnest(partition_list) with ordinality u(p, pos) where kind = 'drop_partition')
select seq, 1 step, 'DROP EXTERNAL TABLE IF EXISTS ' || name || ';' "statement" from drops where kind = 'drop_table'
union all select seq, 2, 'DROP STAGE IF EXISTS lake__' || name || ';' from drops where kind = 'drop_table'
union all select seq, pos::int, 'ALTER EXTERNAL TABLE ' || name || ' DROP PARTITION LOCATION '
    || {t.string_literal("rel_location")} || {_location_comment("new_def.location")}
from listed where rel_location is not null
"""

# Expected export_ddl_plan rows, excluding the statement text.
STATEMENT_KINDS = f"""
with handled as (
    select *, if(kind = 'alter_table', old_def, new_def) d,
        kind = 'alter_table' and old_tbl is distinct from tbl renamed,
        case when kind in ('add_partition', 'drop_partition') then partition_list
            when kind = 'alter_partition' and old_partition is not null then [old_partition] end parts,
        if(kind = 'create_table', 'replace', 'ensure') verb
    from {t.EVENTS} where {t.IN_SCOPE} and {t.KNOWN_KIND}),
defining as (from handled where kind not like 'drop%' and not renamed and {t.is_supported("d")}),
kinds as (
    select seq, 1 rank, 'drop_table' statement_kind from handled where kind = 'drop_table'
    union all select seq, 2, 'drop_root' from handled where kind = 'drop_table'
    union all select seq, 1, 'drop_partition' from handled, unnest(parts) u(p)
        where kind = 'drop_partition' and {t.relative("d.location", "p.location")} is not null
    union all select seq, 1, 'noop' from handled where renamed
    union all select seq, 1, verb || '_root' from defining
    union all select seq, 2, verb || '_table' from defining
    union all select seq, 3, 'refresh' from defining where {t.size("d.partition_keys")} = 0
    union all select seq, 3 + ceil(pos / 100), if(bool_or({t.is_valid_partition("p", "d")}), 'add_partitions', 'noop')
        from defining, unnest(parts) with ordinality u(p, pos) group by 1, 2
    union all select seq, 4, 'drop_columns' from defining
        where kind = 'alter_table' and {t.columns_except("old_def.cols", "new_def.cols")} != []
    union all select seq, 5, 'add_columns' from defining
        where kind = 'alter_table' and {t.columns_except("new_def.cols", "old_def.cols")} != [])
select seq, row_number() over (partition by seq order by rank)::int step, db, tbl, statement_kind
from kinds join handled using (seq)
"""
