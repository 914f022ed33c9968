"""DuckDB SQL reference queries for :mod:`lakemirror.jobs.streams`."""

from lakemirror.jobs import terms_sql as t


def replicated_partitions(events: str, initial_partitions: str) -> str:
    """Build a query for the mirror partitions that remain after applying ``events`` to ``initial_partitions``."""
    return f"""
with handled as (
    select *, {t.is_supported("new_def")} is_supported, if(kind = 'alter_partition', [old_partition], partition_list) parts
    from {events} where {t.IN_SCOPE}),
listed as (
    select db, tbl, seq, pos, kind, coalesce(p.vals, []) vals, is_supported and {t.is_valid_partition("p", "new_def")} is_valid,
        {t.relative("new_def.location", "p.location")} rel_location
    from handled, unnest(parts) with ordinality u(p, pos)),
added as (from listed where kind in ('add_partition', 'alter_partition') and is_valid),
cleared as (from handled where kind = 'drop_table' or (kind = 'create_table' and is_supported)),
ever as (from added union all by name from {initial_partitions})
select db, tbl, {t.array_join("vals", "/")} spec, rel_location, seq from ever r
where not exists (from cleared x where x.db = r.db and x.tbl = r.tbl and (r.seq is null or x.seq > r.seq))
    and not exists (from added x where x.db = r.db and x.tbl = r.tbl and x.vals = r.vals
        and (r.seq is null or [x.seq, x.pos] > [r.seq, r.pos]))
    and not exists (from listed x where x.db = r.db and x.tbl = r.tbl and x.rel_location = r.rel_location
        and x.kind = 'drop_partition' and (r.seq is null or x.seq > r.seq))
"""


CAUGHT_UP_PARTITIONS = replicated_partitions(t.PENDING_EVENTS, t.MIRROR_PARTITIONS)

CAUGHT_UP_FILES = f"""
with handled as (
    select *, if(kind = 'alter_table', old_def, new_def) d, if(kind = 'alter_table', old_db, db) acting_db,
        if(kind = 'alter_partition', [old_partition], partition_list) parts
    from {t.PENDING_EVENTS} where {t.IN_SCOPE} and {t.KNOWN_KIND}),
defining as (
    select acting_db db, tbl, seq, d from handled
    where kind not like 'drop%' and {t.is_supported("d")} and (kind != 'alter_table' or old_tbl = tbl)),
resets as (
    select db, tbl, max(seq) reset_seq from handled
    where kind = 'drop_table' or (kind = 'create_table' and {t.is_supported("d")}) group by all),
touched as (
    from (select db, tbl, seq, d.location, {t.size("d.partition_keys")} n_keys from defining
        union all select db, tbl, null, location, len(partition_keys)
        from mirror_tables semi join defining using (db, tbl))
    left join resets using (db, tbl) where db is not null and (reset_seq is null or seq >= reset_seq)
    qualify row_number() over (partition by db, tbl order by seq nulls first) = 1),
marked as (
    select distinct db, tbl, kind = 'drop_partition' is_drop, {t.relative("d.location", "p.location")} rel_location
    from handled, unnest(parts) u(p) where kind like '%partition' and rel_location is not null
        and (is_drop or ({t.is_supported("d")} and {t.is_valid_partition("p", "d")}))),
live as (select distinct db, tbl, rel_location from ({CAUGHT_UP_PARTITIONS})),
places as (
    select db, tbl, rel_location, rtrim(location, '/') || '/' || rel_location place
    from marked join touched using (db, tbl) where n_keys > 0 and not is_drop
    union all select db, tbl, null, location from touched where n_keys = 0),
emptied as (select db, tbl, rel_location from places union select db, tbl, null from resets),
changed as (select db, tbl from marked union select db, tbl from emptied),
claims as (
    select db, tbl, rel_location, f.*, true is_listed from places join {t.DATA_FILES} f on {t.is_under("place", "path")}
    union all by name from {t.MIRROR_FILES} f where not exists (
        from emptied x where x.db = f.db and x.tbl = f.tbl and x.rel_location is not distinct from f.rel_location))
select db, tbl, rel_location, path, size, modified from claims f
where rel_location is null or not exists (from changed x where x.db = f.db and x.tbl = f.tbl)
    or exists (from live x where x.db = f.db and x.tbl = f.tbl and x.rel_location = f.rel_location)
qualify 1 = row_number() over (
    partition by db, tbl, path order by length(rel_location) desc, is_listed, rel_location desc)
"""

# Outbox commands, excluding their statement text.
OUTBOX_COMMANDS = f"""
with kept as (
    select db, tbl, seq, kind, received_at::date received_on, kind in ('add_partition', 'alter_partition') registers,
        if(kind = 'alter_partition', (old_partition is not null)::int, {t.size("partition_list")}) n
    from {t.EVENTS} where {t.IN_SCOPE} and {t.KNOWN_KIND}),
rounds as (select db, tbl, received_on round_day, min(seq) from_seq from kept group by all),
sent as (
    select *, count(*) filter (not registers) over (partition by db, tbl, round_day order by seq) run
    from kept join rounds using (db, tbl) where received_on <= round_day and seq >= from_seq),
entries as (
    select *, (row_number() over (partition by db, tbl, round_day, run order by seq) - 1) // 100 batch
    from sent, unnest(range(n)) where registers),
commands as (
    select db, tbl, round_day, kind, seq first_seq, seq last_seq, 0 n_partitions, 0 batch from sent where not registers
    union all select db, tbl, round_day, 'add_partition', min(seq), max(seq), count(*), batch
    from entries group by db, tbl, round_day, run, batch)
select db, tbl, row_number() over (partition by db, tbl order by round_day, first_seq, batch) step, round_day, kind,
    first_seq, last_seq, n_partitions::int n_partitions
from commands
"""

AUDIT_LOG = f"""
with acting as (select *, if(kind = 'alter_table', old_def, new_def) d from {t.ALL_EVENTS}),
vetted as (
    select *, case when not ok then 'failed' when {t.EXCLUDED_TABLE} then 'table_excluded'
            when {t.EXCLUDED_DB} then 'db_excluded' when not {t.KNOWN_KIND} then 'unknown_kind'
            when kind = 'alter_table' and old_tbl is distinct from tbl then 'rename'
            when kind not like 'drop%' and not {t.is_supported("d")} then 'unsupported' end verdict,
        case when kind in ('add_partition', 'drop_partition') then partition_list
            when kind = 'alter_partition' and old_partition is not null then [old_partition] end parts
    from acting)
select seq, 0 pos, db, tbl, kind, verdict reason from vetted where verdict is not null
union all
select seq, pos::int, db, tbl, kind, case when kind != 'drop_partition' then {t.partition_error("p", "new_def")}
    when {t.relative("new_def.location", "p.location")} is null then 'outside' end reason
from vetted, unnest(parts) with ordinality u(p, pos) where verdict is null and reason is not null
"""

REPLICATION_LOAD = f"""
select date_trunc('hour', event_time) hour_start, kind, count(*) n_events, count(*) filter (not ok) n_failed,
    sum(if(ok, {t.size("partition_list")}, 0))::bigint n_partitions
from {t.ALL_EVENTS} group by all
"""

OVERTAKEN_EVENTS = f"""
select e.seq, db, tbl, e.kind, max(o.seq) overtaken_by
from {t.ALL_EVENTS} e join catalog_events o using (db, tbl)
where o.seq > e.seq and o.received_at < e.received_at group by all
"""

PARTITION_BURSTS = f"""
with marked as (
    select db, tbl, event_time, {t.size("partition_list")} n_listed,
        event_time > lag(event_time) over (partition by db, tbl order by event_time) + interval 30 minute starts
    from {t.EVENTS} where kind in ('add_partition', 'alter_partition')),
counted as (select *, count(*) filter (starts) over (partition by db, tbl order by event_time) burst from marked)
select db, tbl, min(event_time) first_time, max(event_time) last_time, count(*) n_events,
    sum(n_listed)::bigint n_partitions, ceil(sum(n_listed) / 100)::bigint n_batches
from counted group by db, tbl, burst
"""

UNPUBLISHED_FILES = f"""
with watched as (
    select db, tbl, '' rel_location, location from mirror_tables where len(partition_keys) = 0
    union select db, tbl, rel_location, rtrim(location, '/') || '/' || rel_location
    from mirror_tables join mirror_partitions using (db, tbl) where len(partition_keys) > 0),
landed as (from watched join storage_objects on {t.is_under("location", "path")} where {t.IS_DATA_FILE})
select db, tbl, rel_location, count(distinct path) n_files, max(modified) last_modified
from landed anti join mirror_files using (db, tbl, path) group by all
"""

TRIMMED_JOURNAL = f"""
with owned as (
    select seq, if(kind = 'alter_table' and old_tbl = tbl, coalesce(old_db, db), db) db, tbl, kind,
        kind = 'drop_table' or (kind = 'create_table' and {t.is_supported("new_def")}) resets
    from (from {t.EVENTS} where {t.IN_SCOPE} and {t.KNOWN_KIND}))
select seq, db, tbl, kind, max(if(resets, seq, null)) over (partition by db, tbl) reset_seq
from owned qualify reset_seq is null or seq >= reset_seq
"""
