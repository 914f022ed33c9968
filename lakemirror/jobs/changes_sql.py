"""DuckDB reference queries for :mod:`lakemirror.jobs.changes`."""

from lakemirror.jobs import terms_sql as t

_IS_TABLE_RENAME = "kind = 'alter_table' and old_db is not null and old_tbl is not null and (old_db != db or old_tbl != tbl)"

FILTER_IN_SCOPE = f"select seq, db, tbl, kind from {t.EVENTS} where {t.IN_SCOPE}"

DIFF_SCHEMAS = f"""
with lists as (
    select seq, db, tbl, old_tbl != tbl renamed,
        {t.names(t.columns_except("new_def.cols", "old_def.cols"))} a, {t.names(t.columns_except("old_def.cols", "new_def.cols"))} d
    from {t.EVENTS} where kind = 'alter_table' and old_tbl is not null and old_def is not null)
select seq, db, tbl,
    case when renamed then 'rename' when a = [] and d = [] then 'touch' when d = [] then 'add'
        when a = [] then 'drop' else 'mixed' end change,
    if(renamed, '', {t.array_join("a", ",")}) added, if(renamed, '', {t.array_join("d", ",")}) dropped
from lists
"""

PARTITION_BATCHES = f"""
with marked as (
    select *, kind in ('add_partition', 'alter_partition') registers,
        max(case when not registers then seq end) over (partition by db, tbl order by seq) last_other
    from {t.EVENTS} where {t.KNOWN_KIND}),
runs as (
    select db, tbl, seq, first(seq) over w run_seq, first(new_def.location) over w table_location,
        case when kind = 'add_partition' then partition_list
            when old_partition is not null then [old_partition] end parts
    from marked where registers window w as (partition by db, tbl, last_other order by seq)),
ranked as (
    select *, row_number() over (partition by run_seq order by seq, pos) n
    from runs, unnest(parts) with ordinality u(p, pos))
select db, tbl, run_seq, ceil(n / 100)::int batch_no, table_location, count(*)::int n_partitions,
    min(seq) first_seq, max(seq) last_seq, string_agg({t.array_join("p.vals", "/")}, ';' order by n) specs
from ranked group by all
"""

IGNORED_CHANGES = f"""
with alters as (
    select *, {t.names("old_def.cols")} old_names, {t.names("new_def.cols")} new_names
    from {t.EVENTS} where kind = 'alter_table' and old_def is not null),
touches as (
    select *, partition_list[1] p from {t.EVENTS}
    where kind = 'alter_partition' and old_partition is not null and len(partition_list) > 0)
select seq, 'rename' change, db, tbl from alters where old_db is distinct from db or old_tbl is distinct from tbl
union select seq, 'location', db, tbl from alters where old_def.location is distinct from new_def.location
union select seq, 'storage_format', db, tbl from alters
    where old_def.serde is distinct from new_def.serde or old_def.input_format is distinct from new_def.input_format
        or list_sort(coalesce(map_entries(old_def.serde_params), []))
            != list_sort(coalesce(map_entries(new_def.serde_params), []))
union select seq, 'partition_keys', db, tbl from alters
    where coalesce(old_def.partition_keys, []) != coalesce(new_def.partition_keys, [])
union select seq, 'column_type', db, tbl from alters, unnest(old_def.cols) a(o), unnest(new_def.cols) b(n)
    where o.name = n.name and o.type != n.type
union select seq, 'column_order', db, tbl from alters
    where list_filter(old_names, lambda x: list_contains(new_names, x))
        != list_filter(new_names, lambda x: list_contains(old_names, x))
union select seq, 'partition_location', db, tbl from touches where old_partition.location is distinct from p.location
union select seq, 'partition_values', db, tbl from touches
    where coalesce(old_partition.vals, []) != coalesce(p.vals, [])
"""

RECONCILE_SNAPSHOT_WITH_LOG = f"""
with words as (
    select db, tbl, seq, kind != 'drop_table' there, new_def from {t.EVENTS} where {t.KNOWN_KIND}
    union all select old_db, old_tbl, seq, false, new_def from {t.EVENTS} where {_IS_TABLE_RENAME}),
last_words as (select * from words qualify seq = max(seq) over (partition by db, tbl))
select db, tbl,
    case when seq is null then 'never_logged' when table_id is not null and not there then 'missed_create'
        when table_id is null and there then 'missed_drop'
        when there and (new_def.location is distinct from c.location or coalesce(new_def.cols, []) != c.cols)
            then 'missed_alter' end finding,
    seq last_seq
from last_words full join catalog_tables c using (db, tbl) where finding is not null
"""

REPLICATION_BACKLOG = f"""
with pending as (
    select *, coalesce(max(seq) filter (kind in ('create_table', 'drop_table')) over w, min(seq) over w) replay_from
    from {t.PENDING_EVENTS} where {t.KNOWN_KIND} and {t.IN_SCOPE} window w as (partition by db, tbl))
select db, tbl, count(*) n_pending, min(seq) first_seq, min(event_time) oldest_time,
    sum({t.size("partition_list")})::bigint n_listed, replay_from, count(*) filter (seq >= replay_from) n_needed
from pending group by db, tbl, replay_from
"""

PARTITION_HISTORY = f"""
with listed as (
    select db, tbl, seq, event_time, kind, coalesce(p.vals, []) vals, p.location, pos
    from {t.EVENTS}, unnest(partition_list) with ordinality u(p, pos)
    where kind in ('add_partition', 'alter_partition', 'drop_partition')),
versions as (select * from listed where kind != 'drop_partition' qualify pos = max(pos) over (partition by seq, vals)),
mentions as (
    select db, tbl, seq, vals from listed
    union select db, tbl, seq, coalesce(old_partition.vals, []) from {t.EVENTS}
    where kind in ('add_partition', 'alter_partition', 'drop_partition') and old_partition is not null),
resets as (select db, tbl, seq from {t.EVENTS} where kind in ('create_table', 'drop_table')),
closed as (
    select *, least(
        (select min(seq) from mentions m where m.db = v.db and m.tbl = v.tbl and m.vals = v.vals and m.seq > v.seq),
        (select min(seq) from resets r where r.db = v.db and r.tbl = v.tbl and r.seq > v.seq)) to_seq
    from versions v)
select c.db, c.tbl, {t.array_join("vals", "/")} spec, location, c.seq from_seq, c.event_time valid_from,
    to_seq, e.event_time valid_to
from closed c left join {t.EVENTS} e on e.seq = to_seq
"""

RENAME_LINEAGE = f"""
with recursive renames as (select seq, old_db, old_tbl, db, tbl from {t.EVENTS} where {_IS_TABLE_RENAME}),
departures as (
    select seq, old_db db, old_tbl tbl from renames
    union select seq, db, tbl from {t.EVENTS} where kind in ('create_table', 'drop_table')),
links as (
    select *, (select min(seq) from departures d where d.db = r.db and d.tbl = r.tbl and d.seq > r.seq) next_seq
    from renames r),
chains as (
    select *, 1 hops from links
    union all select c.seq, c.old_db, c.old_tbl, l.db, l.tbl, l.next_seq, hops + 1
    from chains c join links l on l.seq = c.next_seq)
select seq, old_db, old_tbl, db final_db, tbl final_tbl, hops, next_seq is null is_live
from chains qualify hops = max(hops) over (partition by seq)
"""

BUSIEST_TABLES = f"""
select db, tbl, count(*) approx_events from {t.EVENTS}
group by db, tbl having 1000 * count(*) >= (select count(*) from {t.EVENTS})
"""

# Raw lag values for checking the delivery_lag_quantiles estimates.
DELIVERY_LAGS = f"""
select event_time::date event_day, list(epoch_us(received_at) - epoch_us(event_time)) lags
from {t.ALL_EVENTS} group by event_day
"""

# Daily event counts that forecast_event_load trains on and predicts.
DAILY_LOADS = f"select db, event_time::date load_day, count(*) n_events from {t.EVENTS} group by all"
