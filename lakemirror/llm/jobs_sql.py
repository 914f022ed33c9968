"""Those results of :mod:`lakemirror.llm.jobs` that SQL can state, in DuckDB SQL and by brute force."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED = _LOWER.format("coalesce(text, '')")

EXACT_DUPLICATES = f"""
select doc_id, max(doc_id) over same keep_id, count(*) over same group_size, doc_id = max(doc_id) over same kept,
    sha256({_NORMALIZED}) text_sha256
from documents window same as (partition by {_NORMALIZED})
"""

NEAR_DUPLICATE_GROUPS = rf"""
with recursive words as (select doc_id, regexp_extract_all({_NORMALIZED}, '[^\x20\x09-\x0D]+') w from documents),
shingles as materialized (
    select distinct doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 2)),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]))) shingle
    from words where len(w) > 0),
sizes as (select doc_id, count(shingle) n_shingles from documents left join shingles using (doc_id) group by doc_id),
shared as (select x.doc_id a, y.doc_id b, count(*) n from shingles x join shingles y using (shingle) group by all),
links as materialized (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, b from reached join links on other = a)
select doc_id, n_shingles, min(other) component_id, doc_id = min(other) kept
from reached join sizes using (doc_id) group by doc_id, n_shingles
"""

URL_VERDICTS = f"""
with rules(rule_host, rule_path, verdict) as (values
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
urls as (
    select page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) path
    from pages)
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') verdict
from urls left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule_host || rule_path) desc) = 1
"""
