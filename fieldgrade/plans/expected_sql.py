"""Expected-result SQL (DuckDB dialect) for the jobs in :mod:`fieldgrade.plans.jobs`.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. The tests run them in
DuckDB and compare with the Spark jobs. They are written for clarity, not
speed: catalogs are joined with plain theta joins.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _flag(x: str) -> str:
    t = f"lower({_strip(x)})"
    return (f"CASE WHEN {t} IN ('true', '1', 'yes', 'y', '是') THEN true "
            f"WHEN {t} IN ('false', '0', 'no', 'n', '否') THEN false END")


def _catalog_flag(x: str) -> str:
    return f"coalesce(lower({_strip(x)}) IN ('true', '1', 'yes', 'y'), false)"


def _pipe_list(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), '|'), lambda i: {_strip('i')}), "
            f"lambda i: i <> '')")


def _split_on(sep: str) -> str:
    return (f"list_filter(list_transform(string_split(sv, '{sep}'), lambda i: {_strip('i')}), "
            f"lambda i: i <> '')")


def _union_first_seen(lists: str) -> str:
    return (f"list_filter(list_filter(flatten({lists}), lambda i: i <> ''), "
            f"lambda i, p: list_position(list_filter(flatten({lists}), lambda j: j <> ''), i) = p)")


def _level_rank(x: str) -> str:
    return f"CASE {x} WHEN 'L1' THEN 1 WHEN 'L2' THEN 2 WHEN 'L3' THEN 3 WHEN 'L4' THEN 4 ELSE 0 END"


_TEXT = ["table_name", "table_comment", "column_name", "column_comment", "data_type", "sample_value",
         "business_context"]

# Distinct valid inventory observations as typed field records.
NORM_CTE = f"""
norm_raw AS (
    SELECT * FROM field_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scan_id) = 1
),
norm_valid AS (
    SELECT *, {_strip("coalesce(sample_values, '')")} AS sv, coalesce(sample_value, '') AS single
    FROM norm_raw
    WHERE table_name IS NOT NULL AND {_strip('table_name')} <> ''
      AND column_name IS NOT NULL AND {_strip('column_name')} <> ''
),
norm_items AS (
    SELECT *, CASE
        WHEN sv = '' THEN CASE WHEN {_strip('single')} <> '' THEN [{_strip('single')}] ELSE []::VARCHAR[] END
        WHEN starts_with(sv, '[') AND json_valid(sv) AND json_type(sv::JSON) = 'ARRAY'
            THEN list_filter(from_json(sv, '["VARCHAR"]'), lambda i: i IS NOT NULL AND i <> '')
        WHEN contains(sv, '||') THEN {_split_on('||')}
        WHEN contains(sv, '|') THEN {_split_on('|')}
        WHEN contains(sv, ';') THEN {_split_on(';')}
        WHEN contains(sv, '；') THEN {_split_on('；')}
        ELSE [sv] END AS items
    FROM norm_valid
),
norm AS (
    SELECT record_id, database_name, {', '.join(f"coalesce({c}, '') AS {c}" for c in _TEXT)},
        CASE WHEN len(items) = 0 AND single <> '' THEN [single] ELSE items END AS samples,
        {_flag('nullable')} AS nullable, {_flag('is_primary_key')} AS is_primary_key,
        {_flag('is_unique')} AS is_unique,
        CASE WHEN {_strip('label_id')} <> '' THEN {_strip('label_id')} END AS label, scanned_at
    FROM norm_items
)"""

NORMALIZE_FIELDS = f"""WITH {NORM_CTE}
SELECT record_id, database_name, table_name, table_comment, column_name, column_comment, data_type,
       sample_value, samples, business_context, nullable, is_primary_key, is_unique, label, scanned_at
FROM norm"""

QUARANTINE_INVALID_FIELDS = f"""
WITH r AS (SELECT * FROM field_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scan_id) = 1)
SELECT record_id, scan_id, database_name, table_name, column_name,
       CASE WHEN table_name IS NULL OR {_strip('table_name')} = '' THEN 'missing_table_name'
            ELSE 'missing_column_name' END AS reason
FROM r
WHERE table_name IS NULL OR {_strip('table_name')} = '' OR column_name IS NULL OR {_strip('column_name')} = ''"""

LABEL_COUNTS = f"""WITH {NORM_CTE}
SELECT label, count(*) AS record_count FROM norm WHERE label IS NOT NULL GROUP BY label"""

POLICIES_CTE = f"""
policies AS (
    SELECT {_strip('label_id')} AS label_id,
        {_strip("coalesce(category, '')")} AS category, {_strip("coalesce(description, '')")} AS description,
        {_strip("coalesce(default_level, '')")} AS default_level,
        {_catalog_flag('is_personal_info')} AS is_personal_info,
        {_catalog_flag('is_sensitive_personal_info')} AS is_sensitive_personal_info,
        {_catalog_flag('important_data_hint')} AS important_data_hint,
        {_pipe_list('controls')} AS controls, {_pipe_list('keywords')} AS keywords, line_no AS ordinal
    FROM label_policies
    QUALIFY row_number() OVER (PARTITION BY {_strip('label_id')} ORDER BY line_no DESC) = 1
)"""

LOAD_LABEL_CATALOG = f"WITH {POLICIES_CTE} SELECT * FROM policies"

RULES_CTE = f"""
rules AS (
    SELECT line_no AS ordinal, {_strip("coalesce(rule_id, '')")} AS rule_id,
        {_strip("coalesce(rule_name, '')")} AS rule_name,
        coalesce(TRY_CAST(nullif({_strip("coalesce(priority, '')")}, '') AS INTEGER), 0) AS priority,
        {_pipe_list('keywords')} AS keywords, {_pipe_list('regex_features')} AS regex_features,
        {_strip("coalesce(output_category_level1, '')")} AS output_category_level1,
        {_strip("coalesce(output_category_level2, '')")} AS output_category_level2,
        {_strip("coalesce(minimum_level, '')")} AS minimum_level,
        {_pipe_list('risk_tags')} AS risk_tags, {_pipe_list('legal_basis')} AS legal_basis,
        {_strip("coalesce(explanation, '')")} AS explanation, {_pipe_list('controls')} AS controls,
        {_catalog_flag('review_required')} AS review_required
    FROM risk_rules WHERE lower({_strip("coalesce(enabled, '')")}) IN ('true', '1', 'yes', 'y')
)"""

LOAD_RISK_RULES = f"WITH {RULES_CTE} SELECT * FROM rules"


def _detect_cte(src: str, key: str) -> str:
    return f"""
searched AS (
    SELECT {key} AS k, array_to_string(list_concat([concat_ws(' ', table_name, table_comment, column_name,
        column_comment, data_type, business_context)], samples), ' ') AS search
    FROM {src}
),
det AS (
    SELECT s.k, coalesce(list(d.detector_name ORDER BY d.line_no)
        FILTER (WHERE regexp_matches(s.search, d.pattern)), []::VARCHAR[]) AS patterns
    FROM searched s CROSS JOIN detectors d GROUP BY s.k
)"""


def _keyword_fires(whole_token: bool) -> str:
    if not whole_token:
        return "contains(h.hay, lower(w))"
    escaped = r"regexp_replace(lower(w), '([.^$*+?()\[\]{}|\\-])', '\\\1', 'g')"
    return (f"CASE WHEN regexp_matches(w, '[^\\x00-\\x7F]') THEN contains(h.hay, lower(w)) "
            f"ELSE regexp_matches(h.hay, '(^|[^A-Za-z0-9])' || {escaped} || '([^A-Za-z0-9]|$)') END")


def _match_cte(src: str, key: str, whole_token: bool = False) -> str:
    return f"""{_detect_cte(src, key)},
hay AS (
    SELECT f.{key} AS k, d.patterns, list_transform(d.patterns, lambda p: lower(p)) AS hits,
        lower(concat_ws(' ', f.table_name, f.table_comment, f.column_name, f.column_comment, f.data_type,
            f.business_context, f.sample_value, array_to_string(f.samples, ' '))) AS hay
    FROM {src} f JOIN det d ON d.k = f.{key}
),
matched AS (
    SELECT h.k, r.*, list_concat(
        list_transform(list_filter(r.keywords, lambda w: {_keyword_fires(whole_token)}), lambda w: 'keyword:' || w),
        list_transform(list_filter(r.regex_features, lambda x: list_contains(h.hits, lower(x))
            OR contains(h.hay, lower(x))), lambda x: 'regex:' || x)) AS matched_by
    FROM hay h CROSS JOIN rules r
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY priority DESC, ordinal) AS match_rank
    FROM matched WHERE len(matched_by) > 0
),
findings AS (
    SELECT k, count(*) AS match_count,
        arg_max(minimum_level, {_level_rank('minimum_level')} * 1000000 - match_rank) AS rule_level,
        list(rule_id ORDER BY match_rank) AS matched_rules,
        {_union_first_seen('list(risk_tags ORDER BY match_rank)')} AS risk_tags,
        {_union_first_seen('list(legal_basis ORDER BY match_rank)')} AS legal_basis,
        {_union_first_seen('list(controls ORDER BY match_rank)')} AS controls,
        bool_or(review_required) AS review_required,
        coalesce(arg_min(output_category_level1, match_rank) FILTER (WHERE output_category_level1 <> ''), '')
            AS rule_category_level1,
        coalesce(arg_min(output_category_level2, match_rank) FILTER (WHERE output_category_level1 <> ''), '')
            AS rule_category_level2
    FROM ranked GROUP BY k
)"""


DETECT_PATTERNS = f"""WITH {NORM_CTE}, {_detect_cte('norm', 'record_id')}
SELECT k AS record_id, patterns FROM det"""

MATCH_RISK_RULES = f"""WITH {NORM_CTE}, {RULES_CTE}, {_match_cte('norm', 'record_id')}
SELECT k AS record_id, CAST(match_rank AS INTEGER) AS match_rank, ordinal AS rule_ordinal, rule_id, priority,
       minimum_level, matched_by
FROM ranked"""

AGGREGATE_FINDINGS = f"""WITH {NORM_CTE}, {RULES_CTE}, {_match_cte('norm', 'record_id')}
SELECT n.record_id, CAST(coalesce(f.match_count, 0) AS INTEGER) AS match_count, f.rule_level,
       coalesce(f.matched_rules, []::VARCHAR[]) AS matched_rules, coalesce(f.risk_tags, []::VARCHAR[]) AS risk_tags,
       coalesce(f.legal_basis, []::VARCHAR[]) AS legal_basis, coalesce(f.controls, []::VARCHAR[]) AS controls,
       coalesce(f.review_required, false) AS review_required,
       coalesce(f.rule_category_level1, '') AS rule_category_level1,
       coalesce(f.rule_category_level2, '') AS rule_category_level2
FROM norm n LEFT JOIN findings f ON f.k = n.record_id"""

HARVEST_CTE = """
cells_distinct AS (
    SELECT DISTINCT column_uid, row_no, cell_value FROM cell_values
),
first_cells AS (
    SELECT column_uid, list(cell_value ORDER BY row_no) AS samples FROM (
        SELECT *, dense_rank() OVER (PARTITION BY column_uid ORDER BY row_no) AS rk
        FROM cells_distinct WHERE cell_value IS NOT NULL AND cell_value <> '') WHERE rk <= 3
    GROUP BY column_uid
),
harvested AS (
    SELECT c.column_uid AS field_id, c.database_name, c.table_name, coalesce(c.table_comment, '') AS table_comment,
        c.column_name, coalesce(c.column_comment, '') AS column_comment,
        CASE WHEN c.data_type = 'string' THEN 'varchar' ELSE c.data_type END AS data_type,
        coalesce(s.samples[1], '') AS sample_value, coalesce(s.samples, []::VARCHAR[]) AS samples,
        '' AS business_context, c.is_nullable AS nullable, c.is_primary_key AS is_primary_key,
        CAST(NULL AS BOOLEAN) AS is_unique
    FROM column_catalog c LEFT JOIN first_cells s ON s.column_uid = c.column_uid
)"""

HARVEST_FIELDS = f"WITH {HARVEST_CTE} SELECT * FROM harvested"

WAREHOUSE_SENSITIVITY_SCAN = f"""WITH {HARVEST_CTE}, {RULES_CTE}, {_match_cte('harvested', 'field_id')}
SELECT h.field_id AS column_uid, h.database_name, h.table_name, h.column_name, f.rule_level AS level,
       coalesce(f.matched_rules, []::VARCHAR[]) AS matched_rules, coalesce(f.review_required, false) AS review_required,
       d.patterns
FROM harvested h LEFT JOIN findings f ON f.k = h.field_id JOIN det d ON d.k = h.field_id"""

SENSITIVITY_BY_TABLE = f"""WITH scan AS ({WAREHOUSE_SENSITIVITY_SCAN})
SELECT database_name, table_name, count(*) AS column_count,
       count(*) FILTER (WHERE level = 'L1') AS l1_columns, count(*) FILTER (WHERE level = 'L2') AS l2_columns,
       count(*) FILTER (WHERE level = 'L3') AS l3_columns, count(*) FILTER (WHERE level = 'L4') AS l4_columns,
       count(*) FILTER (WHERE level IS NULL) AS unmatched_columns,
       count(*) FILTER (WHERE review_required) AS review_columns,
       arg_max(level, {_level_rank('level')}) FILTER (WHERE level IS NOT NULL) AS max_level
FROM scan GROUP BY database_name, table_name"""

VALUES_CTE = """
vals AS (
    SELECT column_uid, cell_value AS value, count(*) AS cells
    FROM (SELECT DISTINCT column_uid, row_no, cell_value FROM cell_values)
    WHERE cell_value IS NOT NULL AND cell_value <> '' GROUP BY column_uid, cell_value
)"""

PROFILE_COLUMNS = rf"""WITH {VALUES_CTE},
stats AS (
    SELECT column_uid, sum(cells) AS n, min(length(value)) AS min_len, max(length(value)) AS max_len,
        sum(length(value) * cells) AS total_len,
        sum(cells) FILTER (WHERE regexp_full_match(value, '[0-9]+')) AS numeric_cells,
        sum(cells) FILTER (WHERE regexp_matches(value, '[\x{{4e00}}-\x{{9fff}}]')) AS chinese_cells,
        count(*) AS distinct_values
    FROM vals GROUP BY column_uid
),
p AS (
    SELECT c.column_uid, coalesce(s.n, 0) AS value_count, coalesce(s.min_len, 0) AS min_length,
        coalesce(s.max_len, 0) AS max_length,
        CASE WHEN coalesce(s.n, 0) > 0 THEN round_even(s.total_len / s.n, 2) ELSE 0.0 END AS avg_length,
        coalesce(s.n, 0) > 0 AND s.min_len = s.max_len AS fixed_length,
        CASE WHEN coalesce(s.n, 0) > 0 THEN round_even(coalesce(s.numeric_cells, 0) / s.n, 4) ELSE 0.0 END AS numeric_ratio,
        CASE WHEN coalesce(s.n, 0) > 0 THEN round_even(coalesce(s.chinese_cells, 0) / s.n, 4) ELSE 0.0 END AS chinese_ratio,
        CASE WHEN coalesce(s.n, 0) > 0 THEN round_even(s.distinct_values / s.n, 4) ELSE 0.0 END AS unique_ratio
    FROM column_catalog c LEFT JOIN stats s ON s.column_uid = c.column_uid
)
SELECT column_uid, value_count, CAST(min_length AS INTEGER) AS min_length, CAST(max_length AS INTEGER) AS max_length,
       avg_length, fixed_length,
       CASE WHEN avg_length = 0 THEN 'len_empty' WHEN avg_length <= 4 THEN 'len_short'
            WHEN avg_length <= 12 THEN 'len_medium' WHEN avg_length <= 32 THEN 'len_long'
            ELSE 'len_very_long' END AS length_bucket,
       numeric_ratio, chinese_ratio, unique_ratio, unique_ratio >= 0.8 AND value_count >= 3 AS high_unique_ratio
FROM p"""

PATTERN_MATCH_RATIOS = f"""WITH {VALUES_CTE},
totals AS (SELECT column_uid, sum(cells) AS value_count FROM vals GROUP BY column_uid),
hits AS (
    SELECT v.column_uid, d.detector_name, sum(v.cells) AS match_count
    FROM vals v CROSS JOIN detectors d WHERE regexp_matches(v.value, d.pattern)
    GROUP BY v.column_uid, d.detector_name
)
SELECT h.column_uid, h.detector_name, h.match_count, t.value_count,
       round_even(h.match_count / t.value_count, 4) AS match_ratio
FROM hits h JOIN totals t USING (column_uid)"""

STRONG_FORMAT_COLUMNS = f"""WITH r AS ({PATTERN_MATCH_RATIOS})
SELECT r.column_uid, c.database_name, c.table_name, c.column_name, r.detector_name, r.match_ratio, r.value_count
FROM r JOIN column_catalog c USING (column_uid) WHERE r.match_ratio >= 0.6"""

CURRENT_FIELD_INVENTORY = f"""WITH {NORM_CTE}
SELECT database_name, table_name, column_name,
       arg_max(record_id, (scanned_at, record_id)) AS record_id, max(scanned_at) AS scanned_at,
       count(DISTINCT record_id) AS observations, min(scanned_at) AS first_scanned_at
FROM norm GROUP BY database_name, table_name, column_name"""

STREAM_PROFILE_COLUMNS = f"""WITH p AS ({PROFILE_COLUMNS})
SELECT * FROM p WHERE column_uid IN (SELECT column_uid FROM cell_values)"""

READ_FIELDS_CSV = """
SELECT CAST(record_id AS VARCHAR) AS record_id, coalesce(table_name, '') AS table_name,
       coalesce(table_comment, '') AS table_comment, coalesce(column_name, '') AS column_name,
       coalesce(column_comment, '') AS column_comment, coalesce(data_type, '') AS data_type,
       coalesce(sample_value, '') AS sample_value, coalesce(sample_values, '') AS sample_values,
       coalesce(business_context, '') AS business_context, coalesce(nullable, '') AS nullable,
       coalesce(is_primary_key, '') AS is_primary_key, coalesce(is_unique, '') AS is_unique,
       coalesce(label_id, '') AS label_id
FROM field_records"""

def _highest(a: str, b: str) -> str:
    """The higher of two level expressions; the first of equals kept, nulls skipped."""
    return (f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} "
            f"WHEN {_level_rank(b)} > {_level_rank(a)} THEN {b} ELSE {a} END")


_BASE = _highest(_highest("CASE WHEN p.default_level = '' THEN 'L2' ELSE p.default_level END",
                          "CASE WHEN p.is_sensitive_personal_info THEN 'L4' WHEN p.is_personal_info THEN 'L3' END"),
                 "CASE WHEN p.important_data_hint THEN 'L3' END")

POLICY_LOOKUP_CTE = f"""
labelled AS (
    SELECT n.*, CASE WHEN k.label_id IS NOT NULL THEN n.label ELSE 'unknown' END AS policy_label
    FROM norm n LEFT JOIN policies k ON k.label_id = n.label WHERE n.label IS NOT NULL
),
applied AS (
    SELECT l.*, p.category AS policy_category, {_BASE} AS base_level, p.controls AS policy_controls
    FROM labelled l LEFT JOIN policies p ON p.label_id = l.policy_label
)"""

APPLY_LABEL_POLICY = f"""WITH {NORM_CTE}, {POLICIES_CTE}, {POLICY_LOOKUP_CTE}
SELECT record_id, label, policy_label, policy_category AS category, base_level, policy_controls AS controls
FROM applied"""

GRADE_LABELLED_FIELDS = f"""WITH {NORM_CTE}, {POLICIES_CTE}, {RULES_CTE}, {_match_cte('norm', 'record_id')},
{POLICY_LOOKUP_CTE.strip()},
graded AS (
    SELECT a.record_id, a.label, {_highest('a.base_level', 'f.rule_level')} AS level,
        (a.label = 'unknown' OR list_has_any(coalesce(f.risk_tags, []::VARCHAR[]),
            ['important_data_candidate', 'core_data_candidate']) OR coalesce(f.review_required, false))
            AS requires_review,
        {_union_first_seen("[coalesce(a.policy_controls, []::VARCHAR[]), coalesce(f.controls, []::VARCHAR[])]")}
            AS controls,
        coalesce(f.risk_tags, []::VARCHAR[]) AS risk_tags, coalesce(f.matched_rules, []::VARCHAR[]) AS matched_rules,
        coalesce(f.legal_basis, []::VARCHAR[]) AS legal_basis,
        coalesce(f.rule_category_level1, '') AS rule_category_level1,
        coalesce(f.rule_category_level2, '') AS rule_category_level2
    FROM applied a LEFT JOIN findings f ON f.k = a.record_id
)
SELECT record_id, label, level, requires_review, CASE WHEN requires_review THEN 0.5 ELSE 1.0 END AS confidence,
       controls, risk_tags, matched_rules, legal_basis, rule_category_level1, rule_category_level2, 'rule' AS source
FROM graded"""

_PARTS = (r"list_filter(list_transform(regexp_split_to_array(regexp_replace(coalesce({x}, ''), '([a-z0-9])([A-Z])', "
          r"'\1 \2', 'g'), '[^0-9A-Za-z\x{{4e00}}-\x{{9fff}}]+'), lambda t: lower(t)), lambda t: t <> '')")

CATALOG_BOOSTS = f"""WITH {NORM_CTE}, {POLICIES_CTE}, {_detect_cte('norm', 'record_id')},
rec AS (
    SELECT n.record_id, lower(concat_ws(' ', n.table_name, n.table_comment, n.column_name, n.column_comment,
            n.data_type, n.business_context)) AS text,
        list_concat({_PARTS.format(x='n.table_name')}, {_PARTS.format(x='n.column_name')}) AS tokens, d.patterns
    FROM norm n JOIN det d ON d.k = n.record_id
),
kw AS (
    SELECT label_id, lower({_strip('k')}) AS k FROM (SELECT label_id, unnest(keywords) AS k FROM policies)
),
hits AS (
    SELECT r.record_id, kw.label_id, CASE
            WHEN NOT regexp_matches(kw.k, '[^\x00-\x7F]') AND NOT contains(kw.k, '_') THEN 1.0
            WHEN NOT regexp_matches(kw.k, '[^\x00-\x7F]') THEN 1.3
            WHEN length(kw.k) <= 2 THEN 1.0 WHEN length(kw.k) = 3 THEN 1.3 ELSE 1.6 END AS w
    FROM rec r CROSS JOIN kw
    WHERE kw.k <> '' AND CASE WHEN NOT regexp_matches(kw.k, '[^\x00-\x7F]') AND NOT contains(kw.k, '_')
                              THEN list_contains(r.tokens, kw.k) ELSE contains(r.text, kw.k) END
    UNION ALL
    SELECT r.record_id, b.b.label_id, b.b.weight
    FROM rec r JOIN (SELECT detector_name, unnest(boosts) AS b FROM detectors) b
      ON list_contains(r.patterns, b.detector_name)
)
SELECT record_id, label_id, sum(w) AS boost FROM hits GROUP BY record_id, label_id HAVING sum(w) > 0"""

RULE_HIT_COUNTS = f"""WITH {NORM_CTE}, {RULES_CTE},
rec_m AS (WITH {_match_cte('norm', 'record_id')} SELECT ordinal, matched_by FROM ranked),
{HARVEST_CTE.strip()},
col_m AS (WITH {_match_cte('harvested', 'field_id')} SELECT ordinal FROM ranked)
SELECT r.ordinal, r.rule_id,
       (SELECT count(*) FROM rec_m m WHERE m.ordinal = r.ordinal) AS records_matched,
       (SELECT count(*) FROM rec_m m WHERE m.ordinal = r.ordinal
            AND NOT list_bool_or(list_transform(m.matched_by, lambda x: starts_with(x, 'regex:')))) AS keyword_only,
       (SELECT count(*) FROM col_m m WHERE m.ordinal = r.ordinal) AS columns_matched
FROM rules r"""

STREAM_CURRENT_RULE_LEVELS = f"""WITH cur AS ({CURRENT_FIELD_INVENTORY}), fin AS ({AGGREGATE_FINDINGS})
SELECT c.database_name, c.table_name, c.column_name, c.record_id, c.scanned_at, f.rule_level, f.matched_rules,
       f.review_required
FROM cur c JOIN fin f ON f.record_id = c.record_id"""

PROFILE_SAMPLES = rf"""WITH {NORM_CTE},
v AS (SELECT record_id, list_filter(samples, lambda x: x <> '') AS vals FROM norm),
ratios AS (
    SELECT v.record_id,
        map_from_entries(coalesce(list({{'k': d.detector_name, 'v': round_even(len(list_filter(v.vals,
            lambda x: regexp_matches(x, d.pattern))) / len(v.vals), 4)}} ORDER BY d.line_no)
            FILTER (WHERE len(list_filter(v.vals, lambda x: regexp_matches(x, d.pattern))) > 0), [])) AS m
    FROM v CROSS JOIN detectors d GROUP BY v.record_id
),
p AS (
    SELECT record_id, vals, len(vals) AS n, list_transform(vals, lambda x: length(x)) AS lens FROM v
),
q AS (
    SELECT record_id, n, lens, vals,
        CASE WHEN n > 0 THEN round_even(list_sum(lens) / n, 2) ELSE 0.0 END AS avg_length,
        CASE WHEN n > 0 THEN round_even(len(list_distinct(vals)) / n, 4) ELSE 0.0 END AS unique_ratio
    FROM p
)
SELECT q.record_id, CAST(n AS INTEGER) AS sample_count, CAST(coalesce(list_min(lens), 0) AS INTEGER) AS min_length,
       CAST(coalesce(list_max(lens), 0) AS INTEGER) AS max_length, avg_length,
       n > 0 AND len(list_distinct(lens)) = 1 AS fixed_length,
       CASE WHEN avg_length = 0 THEN 'len_empty' WHEN avg_length <= 4 THEN 'len_short'
            WHEN avg_length <= 12 THEN 'len_medium' WHEN avg_length <= 32 THEN 'len_long'
            ELSE 'len_very_long' END AS length_bucket,
       CASE WHEN n > 0 THEN round_even(len(list_filter(vals, lambda x: regexp_full_match(x, '[0-9]+'))) / n, 4)
            ELSE 0.0 END AS numeric_ratio,
       CASE WHEN n > 0 THEN round_even(len(list_filter(vals, lambda x: regexp_matches(x,
            '[\x{{4e00}}-\x{{9fff}}]'))) / n, 4) ELSE 0.0 END AS chinese_ratio,
       unique_ratio, unique_ratio >= 0.8 AND n >= 3 AS high_unique_ratio, r.m AS regex_match_ratios
FROM q JOIN ratios r USING (record_id)"""


ADVICE_CTE = f"""
adv_t AS (
    SELECT *, {_strip("coalesce(reply_text, '')")} AS t FROM advisor_replies
),
adv_c AS (
    SELECT *, CASE WHEN strpos(t, '{{') > 0 AND strpos(reverse(t), '}}') > 0
                    AND length(t) - strpos(reverse(t), '}}') + 1 > strpos(t, '{{')
               THEN substr(t, strpos(t, '{{'), length(t) - strpos(reverse(t), '}}') + 2 - strpos(t, '{{'))
               ELSE t END AS cut
    FROM adv_t
),
adv_e AS (
    SELECT *, CASE WHEN t = '' THEN 'empty reply' WHEN NOT json_valid(cut) THEN 'reply is not valid JSON'
                   WHEN json_type(cut::JSON) <> 'OBJECT' THEN 'reply is not a JSON object' END AS error
    FROM adv_c
),
advice AS (
    SELECT reply_id, record_id, replied_at, error IS NULL AS parse_ok, error,
        CASE WHEN error IS NULL THEN CASE WHEN upper(json_extract_string(cut, '$.level')) IN ('L1', 'L2', 'L3', 'L4')
             THEN upper(json_extract_string(cut, '$.level')) ELSE 'L2' END END AS level,
        CASE WHEN error IS NULL THEN least(greatest(coalesce(TRY_CAST(json_extract_string(cut, '$.confidence')
             AS DOUBLE), 0.0), 0.0), 1.0) END AS confidence,
        CASE WHEN error IS NULL THEN CASE json_type(cut::JSON, '$.requires_review')
             WHEN 'BOOLEAN' THEN json_extract_string(cut, '$.requires_review') = 'true'
             WHEN 'VARCHAR' THEN lower({_strip("json_extract_string(cut, '$.requires_review')")}) = 'true'
             WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(cut, '$.requires_review') AS DOUBLE) = 1
             WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(cut, '$.requires_review') AS DOUBLE) = 1
             WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(cut, '$.requires_review') AS DOUBLE) = 1
             ELSE false END END AS requires_review,
        CASE WHEN error IS NULL THEN CASE json_type(cut::JSON, '$.controls')
             WHEN 'ARRAY' THEN from_json(json_extract(cut, '$.controls'), '["VARCHAR"]')
             WHEN 'VARCHAR' THEN [json_extract_string(cut, '$.controls')]
             ELSE []::VARCHAR[] END ELSE []::VARCHAR[] END AS controls,
        CASE WHEN error IS NULL THEN coalesce(json_extract_string(cut, '$.reason'), '') ELSE '' END AS reason,
        'llm' AS source
    FROM adv_e
)"""

NORMALIZE_ADVICE = f"""WITH {ADVICE_CTE}
SELECT reply_id, record_id, parse_ok, error, level, confidence, requires_review, controls, reason, source
FROM advice"""

STREAM_LATEST_ADVICE = f"""WITH {ADVICE_CTE},
latest AS (
    SELECT * FROM advice WHERE parse_ok
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY replied_at DESC, reply_id DESC) = 1
),
counts AS (
    SELECT record_id, count(*) AS replies, count(*) FILTER (WHERE NOT parse_ok) AS unusable
    FROM advice GROUP BY record_id
)
SELECT c.record_id, c.replies, c.unusable, l.reply_id, l.level, l.confidence, l.requires_review,
       coalesce(l.controls, []::VARCHAR[]) AS controls
FROM counts c LEFT JOIN latest l USING (record_id)"""


MERGE_GRADES = f"""WITH g AS ({GRADE_LABELLED_FIELDS}), a AS ({STREAM_LATEST_ADVICE})
SELECT g.record_id,
       CASE WHEN a.reply_id IS NOT NULL THEN {_highest('g.level', 'a.level')} ELSE g.level END AS level,
       CASE WHEN a.reply_id IS NOT NULL THEN greatest(g.confidence, a.confidence) ELSE g.confidence END AS confidence,
       g.requires_review OR coalesce(a.requires_review, false)
           OR (a.reply_id IS NOT NULL AND {_level_rank('a.level')} < {_level_rank('g.level')})
           OR (a.reply_id IS NULL AND coalesce(a.replies, 0) > 0) AS requires_review,
       CASE WHEN a.reply_id IS NOT NULL THEN {_union_first_seen('[g.controls, a.controls]')} ELSE g.controls END
           AS controls,
       g.risk_tags, g.matched_rules, g.legal_basis, g.rule_category_level1, g.rule_category_level2,
       CASE WHEN a.reply_id IS NOT NULL THEN 'rule+llm' ELSE 'rule' END AS source
FROM g LEFT JOIN a USING (record_id)"""


_HAN_RANGE = r"\x{4e00}-\x{9fff}"


def _ident_tokens(col: str, prefix: str) -> str:
    parts = _PARTS.format(x=col).replace("{{", "{").replace("}}", "}")
    return (f"list_concat(CASE WHEN lower(coalesce({col}, '')) <> '' THEN ['{prefix}_' || lower({col})] "
            f"ELSE []::VARCHAR[] END, list_transform({parts}, lambda t: '{prefix}_' || t))")


def _comment_tokens(col: str, prefix: str) -> str:
    return (f"list_transform(regexp_extract_all(lower(coalesce({col}, '')), '[{_HAN_RANGE}]+|[A-Za-z0-9_]+'), "
            f"lambda t: '{prefix}_' || t)")


_TYPE_ALIASES = [("char", "type_string"), ("varchar", "type_string"), ("nvarchar", "type_string"),
                 ("text", "type_text"), ("json", "type_json"), ("int", "type_integer"),
                 ("integer", "type_integer"), ("bigint", "type_integer"), ("decimal", "type_decimal"),
                 ("number", "type_decimal"), ("numeric", "type_decimal"), ("float", "type_decimal"),
                 ("double", "type_decimal"), ("date", "type_date"), ("datetime", "type_date"),
                 ("timestamp", "type_datetime"), ("bool", "type_boolean"), ("boolean", "type_boolean"),
                 ("binary", "type_binary"), ("blob", "type_binary")]


def _type_tokens(col: str) -> str:
    raw = f"lower({_strip(col)})"
    base = _strip(f"regexp_replace({raw}, '\\(.*\\)', '', 'g')")
    alias = "CASE " + " ".join(f"WHEN contains({base}, '{k}') THEN '{v}'" for k, v in _TYPE_ALIASES) + " END"
    return (f"CASE WHEN {raw} <> '' THEN list_filter(['raw_type_' || {base}, {alias}], lambda t: t IS NOT NULL) "
            f"ELSE []::VARCHAR[] END")


def _flag_tokens() -> str:
    return ("list_filter([CASE WHEN nullable IS NOT NULL THEN 'nullable_' || CAST(nullable AS VARCHAR) END, "
            "CASE WHEN is_primary_key IS NOT NULL THEN 'primary_key_' || CAST(is_primary_key AS VARCHAR) END, "
            "CASE WHEN is_unique IS NOT NULL THEN 'unique_' || CAST(is_unique AS VARCHAR) END], "
            "lambda t: t IS NOT NULL)")


TOKENS_CTE = f"""
toks AS (
    SELECT record_id, list_concat({_ident_tokens('table_name', 'table')}, {_ident_tokens('column_name', 'column')},
        {_comment_tokens('table_comment', 'table_comment')}, {_comment_tokens('column_comment', 'column_comment')},
        {_comment_tokens('business_context', 'business_context')}, {_type_tokens('data_type')}, {_flag_tokens()})
        AS tokens
    FROM norm
)"""

TOKENIZE_METADATA = f"""WITH {NORM_CTE}, {TOKENS_CTE} SELECT record_id, tokens FROM toks"""

PROFILE_CTE = f"""prof AS ({PROFILE_SAMPLES.replace(f"WITH {NORM_CTE},", "WITH", 1)})"""

BUILD_FEATURES = f"""WITH {NORM_CTE}, {TOKENS_CTE}, {PROFILE_CTE}, {_detect_cte('norm', 'record_id')},
dw AS (SELECT detector_name, line_no, weight FROM detectors),
ptok AS (
    SELECT p.record_id, list_concat(
        ['sample_count_' || CAST(p.sample_count AS VARCHAR), p.length_bucket],
        list_filter([CASE WHEN p.fixed_length THEN 'sample_fixed_length' END,
                     CASE WHEN p.numeric_ratio >= 0.8 THEN 'sample_mostly_numeric' END,
                     CASE WHEN p.chinese_ratio >= 0.5 THEN 'sample_contains_chinese' END,
                     CASE WHEN p.high_unique_ratio THEN 'sample_high_unique_ratio' END], lambda t: t IS NOT NULL),
        coalesce((SELECT flatten(list(CASE WHEN p.regex_match_ratios[d.detector_name] >= 0.6
                        THEN ['sample_regex_' || d.detector_name, 'sample_regex_' || d.detector_name,
                              'sample_regex_' || d.detector_name]
                        ELSE ['sample_regex_' || d.detector_name] END ORDER BY d.line_no))
                  FROM dw d WHERE p.regex_match_ratios[d.detector_name] IS NOT NULL), [])) AS t
    FROM prof p
),
rtok AS (
    SELECT k AS record_id, coalesce((SELECT flatten(list(list_transform(range(d.weight), lambda i: 'regex_' ||
            d.detector_name) ORDER BY d.line_no)) FROM dw d WHERE list_contains(det.patterns, d.detector_name)),
            []) AS t
    FROM det
)
SELECT x.record_id, array_to_string(list_filter(list_concat(x.tokens, p.t, r.t), lambda t: t <> ''), ' ')
       AS feature_text
FROM toks x JOIN ptok p USING (record_id) JOIN rtok r USING (record_id)"""


EXPLAIN_FIELDS = f"""WITH {NORM_CTE}, {PROFILE_CTE}, {_detect_cte('norm', 'record_id')}
SELECT n.record_id, list_sort(list_distinct(list_filter(list_concat(
        coalesce((SELECT list(d.evidence) FROM detectors d WHERE list_contains(det.patterns, d.detector_name)), []),
        [CASE WHEN n.table_name <> '' THEN n.table_name || '表' END,
         CASE WHEN n.column_comment <> '' THEN n.column_comment END,
         CASE WHEN n.is_primary_key THEN '主键字段' END, CASE WHEN n.is_unique THEN '唯一字段' END,
         CASE WHEN p.fixed_length THEN '样本固定长度' END, CASE WHEN p.high_unique_ratio THEN '样本高唯一率' END,
         CASE WHEN p.avg_length <> 0 THEN '平均长度约' || CAST(p.avg_length AS VARCHAR) END]),
        lambda t: t IS NOT NULL))) AS evidence
FROM norm n JOIN prof p USING (record_id) JOIN det ON det.k = n.record_id"""


READ_FIELDS_JSON = f"""WITH {NORM_CTE}
SELECT s.source_shape, n.record_id, n.table_name, n.table_comment, n.column_name, n.column_comment, n.data_type,
       n.samples, n.nullable, n.is_primary_key, n.is_unique
FROM norm n CROSS JOIN (VALUES ('array'), ('records'), ('data')) AS s(source_shape)"""


# Columns of the shared benchmark tables with the type names Spark reports for them.
SHARED_COLUMNS = {
    "region": [("r_regionkey", "int"), ("r_name", "varchar")],
    "nation": [("n_nationkey", "int"), ("n_name", "varchar"), ("n_regionkey", "int")],
    "customer": [("c_custkey", "bigint"), ("c_name", "varchar"), ("c_nationkey", "int"), ("c_acctbal", "double"),
                 ("c_mktsegment", "varchar")],
    "supplier": [("s_suppkey", "bigint"), ("s_name", "varchar"), ("s_nationkey", "int"), ("s_acctbal", "double")],
    "part": [("p_partkey", "bigint"), ("p_name", "varchar"), ("p_brand", "varchar"), ("p_type", "varchar"),
             ("p_size", "int"), ("p_retailprice", "double")],
    "orders": [("o_orderkey", "bigint"), ("o_custkey", "bigint"), ("o_orderstatus", "varchar"),
               ("o_totalprice", "double"), ("o_orderdate", "timestamp"), ("o_orderpriority", "varchar")],
    "lineitem": [("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"), ("l_linenumber", "int"),
                 ("l_quantity", "double"), ("l_extendedprice", "double"), ("l_discount", "double"),
                 ("l_tax", "double"), ("l_returnflag", "varchar"), ("l_linestatus", "varchar"),
                 ("l_shipdate", "timestamp")],
    "events": [("event_id", "bigint"), ("ts", "timestamp"), ("user_id", "bigint"), ("event_type", "varchar"),
               ("value", "double"), ("props", "varchar")],
    "documents": [("doc_id", "bigint"), ("text", "varchar"), ("lang", "varchar"), ("source", "varchar"),
                  ("n_chars", "bigint")],
    "embeddings": [("vec_id", "bigint"), ("embedding", "array<float>"), ("label", "int")],
    "pages": [("page_id", "bigint"), ("url", "varchar"), ("html", "varchar")],
    "benchmark": [("item_id", "bigint"), ("text", "varchar")],
    "labels": [("doc_id", "bigint"), ("quality", "int"), ("toxic", "int")],
    "conversations": [("conv_id", "bigint"), ("turn", "bigint"), ("role", "varchar"), ("text", "varchar")],
}


def _shared_samples() -> str:
    parts = []
    for table, cols in SHARED_COLUMNS.items():
        for col, dtype in cols:
            if dtype.startswith("array"):
                continue
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(\"{col}\" AS VARCHAR) AS t "
                         f"FROM {table}")
    return " UNION ALL ".join(parts)


def _shared_meta() -> str:
    rows = ", ".join(f"('{t}', '{c}', '{d}')" for t, cols in SHARED_COLUMNS.items() for c, d in cols)
    return f"(VALUES {rows}) AS m(table_name, column_name, data_type)"


SHARED_TABLES_SENSITIVITY_SCAN = f"""WITH {RULES_CTE},
cells AS ({_shared_samples()}),
top3 AS (
    SELECT table_name, column_name, list(t ORDER BY t) AS samples FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY t) AS rk
        FROM cells WHERE t IS NOT NULL AND t <> '') WHERE rk <= 3 GROUP BY table_name, column_name
),
shared AS (
    SELECT m.table_name || '.' || m.column_name AS field_id, m.table_name, '' AS table_comment, m.column_name,
        '' AS column_comment, m.data_type, coalesce(s.samples[1], '') AS sample_value,
        coalesce(s.samples, []::VARCHAR[]) AS samples, '' AS business_context
    FROM {_shared_meta()} LEFT JOIN top3 s USING (table_name, column_name)
), {_match_cte('shared', 'field_id')}
SELECT s.table_name, s.column_name, s.data_type, f.rule_level AS level,
       coalesce(f.matched_rules, []::VARCHAR[]) AS matched_rules, coalesce(f.review_required, false) AS review_required
FROM shared s LEFT JOIN findings f ON f.k = s.field_id"""


MODEL_CTE = rf"""
feats AS ({BUILD_FEATURES}),
labs AS (WITH {NORM_CTE} SELECT record_id, label FROM norm),
allrec AS (SELECT f.record_id, l.label, f.feature_text FROM feats f JOIN labs l USING (record_id)),
uni AS (SELECT record_id, label, regexp_extract_all(lower(feature_text), '[\p{{L}}\p{{N}}_]{{2,}}') AS u FROM allrec),
terms AS (
    SELECT record_id, label,
        list_concat(u, list_transform(range(1, len(u)), lambda i: u[i] || ' ' || u[i + 1])) AS ts
    FROM uni
),
tf_all AS (
    SELECT record_id, label, term, count(*) AS tf
    FROM (SELECT record_id, label, unnest(ts) AS term FROM terms) GROUP BY record_id, label, term
),
tf_train AS (SELECT * FROM tf_all WHERE label IS NOT NULL),
ntrain AS (SELECT count(*) AS n FROM allrec WHERE label IS NOT NULL),
vocab AS (
    SELECT term, count(*) AS df, ln((1 + any_value(ntrain.n)) / (1 + count(*))) + 1 AS idf
    FROM tf_train, ntrain GROUP BY term
),
vsize AS (SELECT count(*) AS v FROM vocab),
raw_all AS (SELECT t.record_id, t.label, t.term, t.tf, (1 + ln(t.tf)) * v.idf AS raw
            FROM tf_all t JOIN vocab v USING (term)),
tfidf_all AS (
    SELECT record_id, label, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY record_id)) AS weight
    FROM raw_all
),
sums AS (SELECT label, term, sum(weight) AS term_sum FROM tfidf_all WHERE label IS NOT NULL GROUP BY label, term),
totals AS (SELECT label, sum(term_sum) AS total FROM sums GROUP BY label),
classes AS (
    SELECT c.label, c.n AS train_rows, ln(c.n / ntrain.n) AS log_prior,
        ln(0.05 / (t.total + 0.05 * vsize.v)) AS unseen
    FROM (SELECT label, count(*) AS n FROM allrec WHERE label IS NOT NULL GROUP BY label) c
    JOIN totals t USING (label), ntrain, vsize
),
weights AS (
    SELECT s.label, s.term, s.term_sum, ln((s.term_sum + 0.05) / (t.total + 0.05 * vsize.v)) AS log_prob
    FROM sums s JOIN totals t USING (label), vsize
),
sx AS (SELECT record_id, sum(weight) AS sx FROM tfidf_all GROUP BY record_id),
dot AS (
    SELECT x.record_id, w.label, sum(x.weight * (w.log_prob - c.unseen)) AS d
    FROM tfidf_all x JOIN weights w USING (term) JOIN classes c ON c.label = w.label
    GROUP BY x.record_id, w.label
),
scores AS (
    SELECT r.record_id, c.label, c.log_prior + coalesce(sx.sx, 0) * c.unseen + coalesce(dot.d, 0) AS s
    FROM allrec r CROSS JOIN classes c LEFT JOIN sx USING (record_id)
    LEFT JOIN dot ON dot.record_id = r.record_id AND dot.label = c.label
),
smax AS (SELECT record_id, max(s) AS m FROM scores GROUP BY record_id),
expd AS (SELECT s.record_id, s.label, exp(s.s - m.m) AS e FROM scores s JOIN smax m USING (record_id)),
ztot AS (SELECT record_id, list_reduce(list(e ORDER BY label), lambda a, x: a + x) AS z FROM expd GROUP BY record_id),
probs AS (
    SELECT x.record_id, x.label, round_even(x.e / t.z, 6) AS probability FROM expd x JOIN ztot t USING (record_id)
)"""

FIT_VOCABULARY = f"WITH {MODEL_CTE} SELECT term, df, idf FROM vocab"

TFIDF_FEATURES = f"WITH {MODEL_CTE} SELECT record_id, term, CAST(tf AS INTEGER) AS tf, weight FROM tfidf_all"

CLASS_TERM_WEIGHTS = f"""WITH {MODEL_CTE}
SELECT w.label, w.term, w.term_sum, w.log_prob, c.unseen AS unseen_log_prob
FROM weights w JOIN classes c USING (label)"""

TRAIN_FIELD_MODEL = f"WITH {MODEL_CTE} SELECT label, train_rows, log_prior FROM classes"

PREDICT_PROBA = f"WITH {MODEL_CTE} SELECT record_id, label, probability FROM probs"


PREDICT_FIELDS = f"""WITH {MODEL_CTE},
ev AS ({EXPLAIN_FIELDS}),
dt AS (WITH {NORM_CTE}, {_detect_cte('norm', 'record_id')} SELECT k AS record_id, patterns FROM det),
ranked_p AS (
    SELECT record_id, list({{'label': label, 'probability': probability}} ORDER BY probability DESC, label) AS r
    FROM probs GROUP BY record_id
)
SELECT p.record_id, p.r[1].label AS label, round_even(p.r[1].probability, 4) AS confidence,
       list_transform(p.r[1:3], lambda c: {{'label': c.label, 'probability': round_even(c.probability, 4)}})
           AS candidates,
       p.r[1].probability < 0.6 AS need_review, dt.patterns, ev.evidence
FROM ranked_p p JOIN dt USING (record_id) JOIN ev USING (record_id)"""

CLASSIFY_FIELDS = f"""WITH {MODEL_CTE}, {POLICIES_CTE},
bst AS ({CATALOG_BOOSTS}),
dt AS (WITH {NORM_CTE}, {_detect_cte('norm', 'record_id')} SELECT k AS record_id, patterns FROM det),
boosted AS (
    SELECT p.record_id, p.label, p.probability + coalesce(b.boost, 0) AS s
    FROM probs p LEFT JOIN bst b ON b.record_id = p.record_id AND b.label_id = p.label
),
stot AS (SELECT record_id, list_reduce(list(s ORDER BY label), lambda a, x: a + x) AS total
         FROM boosted GROUP BY record_id),
scored AS (
    SELECT b.record_id, b.label, CASE WHEN t.total > 0 THEN b.s / t.total ELSE b.s END AS score
    FROM boosted b JOIN stot t USING (record_id)
),
ranked_s AS (
    SELECT record_id, list({{'label': label, 'score': score}} ORDER BY round_even(score, 10) DESC, label) AS r
    FROM scored GROUP BY record_id
)
SELECT r.record_id, r.r[1].label AS label, coalesce(pol.category, r.r[1].label) AS category,
       round_even(r.r[1].score, 4) AS confidence,
       list_transform(r.r[1:3], lambda c: {{'label': c.label, 'probability': round_even(c.score, 4)}}) AS candidates,
       r.r[1].score < 0.6 AS need_review, dt.patterns
FROM ranked_s r JOIN dt USING (record_id) LEFT JOIN policies pol ON pol.label_id = r.r[1].label"""


SUMMARIZE_REPORT = f"""WITH c AS ({CLASSIFY_FIELDS}), f AS ({AGGREGATE_FINDINGS}), pol AS ({LOAD_LABEL_CATALOG}),
keyed AS (
    SELECT c.record_id, c.label, c.confidence,
        CASE WHEN c.label IN (SELECT label_id FROM pol) THEN c.label ELSE 'unknown' END AS policy_label
    FROM c
),
graded AS (
    SELECT k.record_id, {_highest(_BASE, 'f.rule_level')} AS level,
        (k.confidence < 0.55 OR k.label = 'unknown'
         OR list_has_any(f.risk_tags, ['important_data_candidate', 'core_data_candidate'])
         OR f.review_required) AS requires_review
    FROM keyed k JOIN pol p ON p.label_id = k.policy_label JOIN f ON f.record_id = k.record_id
)
SELECT count(*) AS total_fields, count(*) FILTER (WHERE level IN ('L3', 'L4')) AS sensitive_fields,
       count(*) FILTER (WHERE requires_review) AS review_fields,
       count(*) FILTER (WHERE level = 'L1') AS l1_fields, count(*) FILTER (WHERE level = 'L2') AS l2_fields,
       count(*) FILTER (WHERE level = 'L3') AS l3_fields, count(*) FILTER (WHERE level = 'L4') AS l4_fields
FROM graded"""


# Harvested warehouse columns in the record shape, under the name the feature SQL reads.
HARVEST_AS_NORM_CTE = f"""{HARVEST_CTE.strip()},
norm AS (
    SELECT field_id AS record_id, database_name, table_name, table_comment, column_name, column_comment, data_type,
        sample_value, samples, business_context, nullable, is_primary_key, is_unique,
        CAST(NULL AS VARCHAR) AS label
    FROM harvested
)"""

WAREHOUSE_SCORING_CTE = rf"""
wfeats AS ({BUILD_FEATURES.replace(NORM_CTE, HARVEST_AS_NORM_CTE, 1)}),
wuni AS (SELECT record_id, regexp_extract_all(lower(feature_text), '[\p{{L}}\p{{N}}_]{{2,}}') AS u FROM wfeats),
wterms AS (
    SELECT record_id, list_concat(u, list_transform(range(1, len(u)), lambda i: u[i] || ' ' || u[i + 1])) AS ts
    FROM wuni
),
wtf AS (SELECT record_id, term, count(*) AS tf FROM (SELECT record_id, unnest(ts) AS term FROM wterms)
        GROUP BY record_id, term),
wraw AS (SELECT t.record_id, t.term, (1 + ln(t.tf)) * v.idf AS raw FROM wtf t JOIN vocab v USING (term)),
wx AS (SELECT record_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY record_id)) AS weight FROM wraw),
wsx AS (SELECT record_id, sum(weight) AS sx FROM wx GROUP BY record_id),
wdot AS (
    SELECT x.record_id, w.label, sum(x.weight * (w.log_prob - c.unseen)) AS d
    FROM wx x JOIN weights w USING (term) JOIN classes c ON c.label = w.label GROUP BY x.record_id, w.label
),
wscores AS (
    SELECT r.record_id, c.label, c.log_prior + coalesce(wsx.sx, 0) * c.unseen + coalesce(wdot.d, 0) AS s
    FROM wfeats r CROSS JOIN classes c LEFT JOIN wsx USING (record_id)
    LEFT JOIN wdot ON wdot.record_id = r.record_id AND wdot.label = c.label
),
wmax AS (SELECT record_id, max(s) AS m FROM wscores GROUP BY record_id),
wexp AS (SELECT s.record_id, s.label, exp(s.s - m.m) AS e FROM wscores s JOIN wmax m USING (record_id)),
wz AS (SELECT record_id, list_reduce(list(e ORDER BY label), lambda a, x: a + x) AS z FROM wexp GROUP BY record_id),
wprobs AS (SELECT x.record_id, x.label, round_even(x.e / t.z, 6) AS probability FROM wexp x JOIN wz t USING (record_id))"""

CLASSIFY_WAREHOUSE_COLUMNS = f"""WITH {MODEL_CTE}, {POLICIES_CTE}, {WAREHOUSE_SCORING_CTE},
bst AS ({CATALOG_BOOSTS.replace(NORM_CTE, HARVEST_AS_NORM_CTE, 1)}),
fnd AS ({AGGREGATE_FINDINGS.replace(NORM_CTE, HARVEST_AS_NORM_CTE, 1)}),
boosted AS (
    SELECT p.record_id, p.label, p.probability + coalesce(b.boost, 0) AS s
    FROM wprobs p LEFT JOIN bst b ON b.record_id = p.record_id AND b.label_id = p.label
),
stot AS (SELECT record_id, list_reduce(list(s ORDER BY label), lambda a, x: a + x) AS total
         FROM boosted GROUP BY record_id),
scored AS (
    SELECT b.record_id, b.label, CASE WHEN t.total > 0 THEN b.s / t.total ELSE b.s END AS score
    FROM boosted b JOIN stot t USING (record_id)
),
ranked_s AS (
    SELECT record_id, list({{'label': label, 'score': score}} ORDER BY round_even(score, 10) DESC, label) AS r
    FROM scored GROUP BY record_id
),
cls AS (
    SELECT record_id, r[1].label AS label, round_even(r[1].score, 4) AS confidence, r[1].score < 0.6 AS need_review
    FROM ranked_s
),
keyed AS (
    SELECT c.*, CASE WHEN c.label IN (SELECT label_id FROM policies) THEN c.label ELSE 'unknown' END AS policy_label
    FROM cls c
),
graded AS (
    SELECT k.record_id, k.label, coalesce(q.category, k.label) AS category, k.confidence, k.need_review,
        {_highest(_BASE, 'f.rule_level')} AS level,
        (k.confidence < 0.55 OR k.label = 'unknown'
         OR list_has_any(f.risk_tags, ['important_data_candidate', 'core_data_candidate'])
         OR f.review_required) AS requires_review, f.matched_rules
    FROM keyed k JOIN policies p ON p.label_id = k.policy_label JOIN fnd f ON f.record_id = k.record_id
    LEFT JOIN policies q ON q.label_id = k.label
)
SELECT g.record_id AS field_id, c.database_name, c.table_name, c.column_name, g.label, g.category, g.confidence,
       g.need_review, g.level, g.requires_review, g.matched_rules
FROM graded g JOIN column_catalog c ON c.column_uid = g.record_id"""


MATCH_RISK_RULES_WHOLE_TOKEN = f"""WITH {NORM_CTE}, {RULES_CTE}, {_match_cte('norm', 'record_id', whole_token=True)}
SELECT k AS record_id, CAST(match_rank AS INTEGER) AS match_rank, ordinal AS rule_ordinal, rule_id, priority,
       minimum_level, matched_by
FROM ranked"""


STRATIFIED_SPLIT = f"""WITH {NORM_CTE},
lab AS (
    SELECT record_id, label,
        ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 15))::BIGINT AS h
    FROM norm WHERE label IS NOT NULL
),
counts AS (SELECT label, count(*) AS c FROM lab GROUP BY label),
facts AS (
    SELECT sum(c) AS n, count(*) AS l, min(c) >= 2 AS strat,
        least(greatest(CAST(ceil(sum(c) * 0.4 - 1e-9) AS BIGINT), 1), sum(c) - 1) AS t0
    FROM counts
),
tc AS (
    SELECT n, l, strat, CASE WHEN strat THEN least(greatest(t0, l), n - l) ELSE t0 END AS t FROM facts
),
base AS (
    SELECT c.label, c.c, (tc.t * c.c) // tc.n AS q, (tc.t * c.c) % tc.n AS rem, tc.t FROM counts c, tc
),
quota AS (
    SELECT label, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                             <= t - sum(q) OVER () THEN 1 ELSE 0 END AS quota
    FROM base
),
ranked AS (
    SELECT l.*, row_number() OVER (PARTITION BY l.label ORDER BY l.h, l.record_id) AS rk_label,
        row_number() OVER (ORDER BY l.h, l.record_id) AS rk_all
    FROM lab l
)
SELECT r.record_id, r.label,
       CASE WHEN tc.strat THEN r.rk_label <= q.quota ELSE r.rk_all <= tc.t END AS is_test
FROM ranked r JOIN quota q USING (label), tc"""


# Queries whose result the expected-result SQL states exactly, by job name.
BY_QUERY = {
    "normalize_fields": NORMALIZE_FIELDS,
    "stream_normalize_fields": NORMALIZE_FIELDS,
    "quarantine_invalid_fields": QUARANTINE_INVALID_FIELDS,
    "label_counts": LABEL_COUNTS,
    "stratified_split": STRATIFIED_SPLIT,
    "load_label_catalog": LOAD_LABEL_CATALOG,
    "load_risk_rules": LOAD_RISK_RULES,
    "detect_patterns": DETECT_PATTERNS,
    "match_risk_rules": MATCH_RISK_RULES,
    "match_risk_rules_whole_token": MATCH_RISK_RULES_WHOLE_TOKEN,
    "aggregate_findings": AGGREGATE_FINDINGS,
    "harvest_fields": HARVEST_FIELDS,
    "warehouse_sensitivity_scan": WAREHOUSE_SENSITIVITY_SCAN,
    "stream_warehouse_sensitivity": WAREHOUSE_SENSITIVITY_SCAN,
    "sensitivity_by_table": SENSITIVITY_BY_TABLE,
    "profile_columns": PROFILE_COLUMNS,
    "pattern_match_ratios": PATTERN_MATCH_RATIOS,
    "strong_format_columns": STRONG_FORMAT_COLUMNS,
    "stream_profile_columns": STREAM_PROFILE_COLUMNS,
    "current_field_inventory": CURRENT_FIELD_INVENTORY,
    "apply_label_policy": APPLY_LABEL_POLICY,
    "grade_labelled_fields": GRADE_LABELLED_FIELDS,
    "catalog_boosts": CATALOG_BOOSTS,
    "rule_hit_counts": RULE_HIT_COUNTS,
    "stream_current_rule_levels": STREAM_CURRENT_RULE_LEVELS,
    "profile_samples": PROFILE_SAMPLES,
    "normalize_advice": NORMALIZE_ADVICE,
    "stream_latest_advice": STREAM_LATEST_ADVICE,
    "merge_grades": MERGE_GRADES,
    "tokenize_metadata": TOKENIZE_METADATA,
    "build_features": BUILD_FEATURES,
    "explain_fields": EXPLAIN_FIELDS,
    "read_fields_csv": READ_FIELDS_CSV,
    "read_fields_json": READ_FIELDS_JSON,
    "shared_tables_sensitivity_scan": SHARED_TABLES_SENSITIVITY_SCAN,
    "fit_vocabulary": FIT_VOCABULARY,
    "tfidf_features": TFIDF_FEATURES,
    "class_term_weights": CLASS_TERM_WEIGHTS,
    "train_field_model": TRAIN_FIELD_MODEL,
    "predict_proba": PREDICT_PROBA,
    "predict_fields": PREDICT_FIELDS,
    "classify_fields": CLASSIFY_FIELDS,
    "summarize_report": SUMMARIZE_REPORT,
    "classify_warehouse_columns": CLASSIFY_WAREHOUSE_COLUMNS,
}
