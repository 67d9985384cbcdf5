"""Plain SQL statements of what the study's queries return, for checking the Spark jobs.

Each constant is one self-contained DuckDB statement over views named after the input tables
(interaction_records, taxon_links, taxon_cache, datasets, name_corrections, name_stopwords). They follow
the definitions row by row, at the edge level and without the Spark plan's shortcuts, so that a test
comparing the two checks the shortcuts too. Strings compare in binary order in both engines.
"""

from __future__ import annotations

from foodweb import rules


def _ns(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _case_rename(column: str, rule_list) -> str:
    mapping = rules.composed_synonyms(rule_list)
    if not mapping:
        return column
    whens = " ".join(f"WHEN '{v}' THEN '{c}'" for v, c in mapping.items())
    return f"CASE {column} {whens} ELSE {column} END"


def _split(col: str) -> str:
    return f"list_transform(string_split({col}, '|'), lambda x: trim(x, ' '))"


def _category_sql(names_col: str) -> str:
    parts = []
    for name, inc, exc in rules.DIET_CATEGORIES:
        if not inc and not exc:
            cond = f"coalesce(list_contains({names_col}, '{name}'), false)"
        else:
            inc_l = "[" + ", ".join(f"'{x}'" for x in inc) + "]"
            exc_l = "[" + ", ".join(f"'{x}'" for x in exc) + "]"
            cond = (f"(coalesce(list_has_any({names_col}, {inc_l}), false) "
                    f"AND NOT coalesce(list_has_any({names_col}, {exc_l}), false))")
        parts.append(f"CAST({cond} AS INTEGER) AS {name}")
    return ",\n       ".join(parts)


FEEDING = "('eats', 'preysOn', 'eatenBy', 'preyedUponBy')"

# Distinct interactions, oriented edges, term lookup, resolved and namespace edges, prey entries.
BASE_CTES = f"""
recs AS (SELECT * FROM interaction_records),
di AS (SELECT DISTINCT source_id, source_name, interaction_type, target_id, target_name FROM recs),
edges AS (
  SELECT CASE WHEN interaction_type IN ('eats', 'preysOn') THEN source_id ELSE target_id END AS pred_id,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN source_name ELSE target_name END AS pred_name,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_id ELSE source_id END AS prey_id,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_name ELSE source_name END AS prey_name
  FROM di WHERE interaction_type IN {FEEDING}),
valid_links AS (SELECT provided_id, provided_name, resolved_id FROM taxon_links
                WHERE resolved_id IN (SELECT id FROM taxon_cache)),
terms AS (SELECT source_id AS term_id, source_name AS term_name FROM recs
          UNION SELECT target_id, target_name FROM recs),
cand AS (
  SELECT DISTINCT t.term_id, t.term_name, l.resolved_id FROM terms t JOIN valid_links l ON l.provided_id = t.term_id
  UNION ALL
  SELECT DISTINCT t.term_id, t.term_name, l.resolved_id FROM terms t JOIN valid_links l ON l.provided_name = t.term_name
  WHERE NOT EXISTS (SELECT 1 FROM valid_links v WHERE v.provided_id = t.term_id)),
term_links AS (
  SELECT term_id, term_name, resolved_id FROM (
    SELECT *, row_number() OVER (PARTITION BY term_id, term_name ORDER BY resolved_id) AS rn FROM cand)
  WHERE rn <= {rules.MAX_LINKS_PER_TERM}),
cache1 AS (SELECT DISTINCT id, name, rank, path_ids, path_names, path_ranks FROM taxon_cache),
term_entries AS (
  SELECT tl.term_id, tl.term_name, c.id AS resolved_id, c.name AS resolved_name, c.rank AS resolved_rank,
         c.path_ids, c.path_names, c.path_ranks
  FROM term_links tl JOIN cache1 c ON c.id = tl.resolved_id),
prepared AS (
  SELECT e.prey_id, e.prey_name, te.resolved_id AS pred_id, te.resolved_name AS pred_name
  FROM edges e JOIN term_entries te
    ON e.pred_id IS NOT DISTINCT FROM te.term_id AND e.pred_name IS NOT DISTINCT FROM te.term_name),
ns AS (SELECT * FROM prepared WHERE pred_id LIKE '{rules.FISH_NAMESPACE}%'),
path_links AS (
  SELECT n.pred_id, n.pred_name, p.resolved_id, p.resolved_name, p.path_ids, p.path_names
  FROM ns n JOIN term_entries p ON n.prey_id IS NOT DISTINCT FROM p.term_id AND n.prey_name IS NOT DISTINCT FROM p.term_name)
"""


def _with(body: str, extra: str = "", records: str = "interaction_records") -> str:
    ctes = BASE_CTES.replace("SELECT * FROM interaction_records", f"SELECT * FROM {records}") + ("," + extra if extra else "")
    return f"WITH {ctes}\n{body}"


def _matrix_ctes() -> str:
    return f"""
amb AS (
  SELECT resolved_id, resolved_name, scheme FROM (
    SELECT *, count(*) OVER (PARTITION BY resolved_name, scheme) AS n FROM (
      SELECT DISTINCT resolved_name, resolved_id, split_part(resolved_id, ':', 1) AS scheme FROM path_links))
  WHERE n >= 2),
flagged AS (
  SELECT CAST(CASE WHEN pred_id LIKE '{rules.SPECIES_CODE_PREFIX}%'
                   THEN substr(pred_id, {len(rules.SPECIES_CODE_PREFIX) + 1}) ELSE pred_id END AS VARCHAR) AS code,
         pred_name AS name,
         {_category_sql(_split("path_names"))}
  FROM path_links WHERE resolved_id NOT IN (SELECT resolved_id FROM amb)),
matrix AS (
  SELECT TRY_CAST(code AS INTEGER) AS id, name,
         {", ".join(f"max({n}) AS {n}" for n in rules.CATEGORY_NAMES)}
  FROM flagged WHERE regexp_full_match(code, '-?[0-9]+') AND TRY_CAST(code AS INTEGER) IS NOT NULL
  GROUP BY 1, 2)
"""


def _rank_ctes(rank: str) -> str:
    rule_list = rules.SYNONYMS[rank]
    return f"""
ranked_entries AS (
  SELECT *, CASE WHEN pos IS NOT NULL THEN nullif(ids[pos], '') END AS rank_id,
            CASE WHEN pos IS NOT NULL THEN nullif(nms[pos], '') END AS rank_name
  FROM (SELECT *, list_position(rks, '{rank}') AS pos FROM (
          SELECT *, {_split("path_ids")} AS ids, {_split("path_names")} AS nms, {_split("path_ranks")} AS rks
          FROM term_entries))),
ranked_links AS (
  SELECT n.prey_id, n.prey_name, n.pred_id, n.pred_name, r.resolved_id, r.resolved_name, r.resolved_rank,
         r.rank_id, r.rank_name
  FROM ns n JOIN ranked_entries r
    ON n.prey_id IS NOT DISTINCT FROM r.term_id AND n.prey_name IS NOT DISTINCT FROM r.term_name
  WHERE r.rank_name IS NOT NULL),
prey_map AS (SELECT DISTINCT prey_id, prey_name, resolved_id, resolved_name FROM ranked_links),
hom_groups AS (
  SELECT prey_id, prey_name, scheme FROM (
    SELECT DISTINCT prey_id, prey_name, split_part(resolved_id, ':', 1) AS scheme, resolved_id, resolved_name
    FROM prey_map WHERE resolved_id IS NOT NULL)
  GROUP BY prey_id, prey_name, scheme HAVING count(*) >= 2),
hom AS (
  SELECT DISTINCT pm.prey_id, pm.prey_name, pm.resolved_id, pm.resolved_name FROM prey_map pm JOIN hom_groups g
    ON {_ns("pm", "g", ["prey_id", "prey_name"])} AND split_part(pm.resolved_id, ':', 1) = g.scheme),
kept AS (
  SELECT * FROM ranked_links r WHERE NOT EXISTS (
    SELECT 1 FROM hom h WHERE {_ns("h", "r", ["prey_id", "prey_name", "resolved_id", "resolved_name"])})),
unrenamed AS (SELECT DISTINCT pred_id, pred_name, prey_id, prey_name, rank_id, rank_name FROM kept),
pp AS (SELECT DISTINCT pred_id, pred_name, prey_id, prey_name, rank_id, {_case_rename("rank_name", rule_list)} AS rank_name
       FROM unrenamed),
votes AS (SELECT prey_id, prey_name, rank_name, count(*) AS votes FROM pp WHERE rank_id IS NOT NULL
          GROUP BY prey_id, prey_name, rank_name),
winners AS (
  SELECT prey_id, prey_name, rank_name, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY prey_id, prey_name ORDER BY votes DESC, rank_name ASC) AS rn FROM votes)
  WHERE rn = 1),
majority AS (SELECT DISTINCT rank_name FROM winners),
pred_major AS (SELECT DISTINCT pred_id, pred_name, rank_name FROM pp
               WHERE rank_id IS NOT NULL AND rank_name IN (SELECT rank_name FROM majority)),
breadth AS (SELECT pred_id, pred_name, count(*) AS n_ranks, (SELECT count(*) FROM majority) AS n_ranks_total
            FROM pred_major GROUP BY pred_id, pred_name)
"""


DISTINCT_INTERACTIONS = _with("SELECT * FROM di")
INTERACTION_LABELS = _with("SELECT interaction_type, count(*) AS n_interactions FROM di GROUP BY interaction_type")
ORIENTED_EDGES = _with("SELECT * FROM edges")
RESOLVE_TERMS = _with("""
SELECT t.term_id, t.term_name, CASE WHEN e.resolved_id IS NULL THEN 'NONE' ELSE 'SAME_AS' END AS relation,
       e.resolved_id, e.resolved_name, e.resolved_rank
FROM terms t LEFT JOIN term_entries e ON t.term_id IS NOT DISTINCT FROM e.term_id AND t.term_name IS NOT DISTINCT FROM e.term_name
""")
PREPARE_EDGES = _with("SELECT * FROM prepared")
NAMESPACE_EDGES = _with("SELECT * FROM ns")
UNMATCHED_PREY = _with("""
SELECT n.prey_id, n.prey_name, n.pred_id, n.pred_name, 'NONE' AS relation FROM ns n
WHERE NOT EXISTS (SELECT 1 FROM term_entries e WHERE e.term_id IS NOT DISTINCT FROM n.prey_id AND e.term_name IS NOT DISTINCT FROM n.prey_name)
""")
MATCH_SUMMARY = _with("""
SELECT relation, count(*) AS n_rows, count(DISTINCT (prey_id, prey_name)) AS n_terms FROM (
  SELECT n.prey_id, n.prey_name,
         CASE WHEN EXISTS (SELECT 1 FROM term_entries e WHERE e.term_id IS NOT DISTINCT FROM n.prey_id
                           AND e.term_name IS NOT DISTINCT FROM n.prey_name) THEN 'SAME_AS' ELSE 'NONE' END AS relation
  FROM ns n)
GROUP BY relation
""")
LINK_OVERFLOW_TERMS = _with("""
SELECT term_id, term_name, count(DISTINCT resolved_id) AS n_entries FROM cand GROUP BY term_id, term_name
HAVING count(DISTINCT resolved_id) > 125
""")
DANGLING_LINKS = """
SELECT resolved_id, count(*) AS n_links, count(DISTINCT (provided_id, provided_name)) AS n_terms
FROM taxon_links WHERE resolved_id NOT IN (SELECT id FROM taxon_cache) GROUP BY resolved_id
"""
PATH_LINKS = _with("SELECT * FROM path_links")
AMBIGUOUS_PREY_IDS = _with("SELECT * FROM amb", _matrix_ctes())
CATEGORY_MATRIX = _with(
    f"SELECT id, name, {', '.join(rules.CATEGORY_NAMES)}, 29 AS Categories_total, "
    f"CAST({' + '.join(rules.CATEGORY_NAMES)} AS INTEGER) AS Categories_matched FROM matrix ORDER BY id, name",
    _matrix_ctes(),
)
CATEGORY_PREVALENCE = _with(
    "SELECT category, CAST(n AS BIGINT) AS n_predators, n / (SELECT count(*) FROM matrix) AS share FROM ("
    + " UNION ALL ".join(f"SELECT '{n}' AS category, coalesce(sum({n}), 0) AS n FROM matrix"
                         for n in rules.CATEGORY_NAMES) + ")",
    _matrix_ctes(),
)


def _rank_query(rank: str, body: str, records: str = "interaction_records") -> str:
    return _with(body, _rank_ctes(rank), records)


RANKED_PREY_LINKS_ORDER = _rank_query("order", "SELECT * FROM ranked_links")
RANKED_PREY_LINKS_CLASS = _rank_query("class", "SELECT * FROM ranked_links")
PREY_MAP_ORDER = _rank_query("order", "SELECT * FROM prey_map")
LIKELY_HOMONYMS_ORDER = _rank_query("order", "SELECT * FROM hom")
LIKELY_HOMONYMS_CLASS = _rank_query("class", "SELECT * FROM hom")
PRED_PREY_ORDER = _rank_query("order", "SELECT * FROM pp")
PRED_PREY_CLASS = _rank_query("class", "SELECT * FROM pp")
PAIR_FREQUENCY_ORDER = _rank_query(
    "order", "SELECT count(*) AS n, prey_name, rank_name FROM pp GROUP BY prey_name, rank_name "
             "ORDER BY n DESC, prey_name DESC, rank_name DESC")
PAIR_FREQUENCY_CLASS = _rank_query(
    "class", "SELECT count(*) AS n, prey_name, rank_name FROM pp GROUP BY prey_name, rank_name "
             "ORDER BY n DESC, prey_name DESC, rank_name DESC")
RANK_VOTES_ORDER = _rank_query("order", "SELECT * FROM votes")
RANK_WINNERS_ORDER = _rank_query("order", "SELECT * FROM winners")
RANK_WINNERS_CLASS = _rank_query("class", "SELECT * FROM winners")
MAJORITY_ORDERS = _rank_query("order", "SELECT * FROM majority ORDER BY rank_name")
MAJORITY_CLASSES = _rank_query("class", "SELECT * FROM majority ORDER BY rank_name")
_MINORITY = ("SELECT DISTINCT rank_name FROM pp WHERE rank_id IS NOT NULL "
             "AND rank_name NOT IN (SELECT rank_name FROM majority) ORDER BY rank_name")
MINORITY_ORDERS = _rank_query("order", _MINORITY)
MINORITY_CLASSES = _rank_query("class", _MINORITY)
PREDATOR_MAJORITY_ORDERS = _rank_query("order", "SELECT * FROM pred_major")
PREDATOR_MAJORITY_CLASSES = _rank_query("class", "SELECT * FROM pred_major")
BREADTH_BY_ORDER = _rank_query("order", "SELECT * FROM breadth")
BREADTH_BY_CLASS = _rank_query("class", "SELECT * FROM breadth")
ONE_PER_LINK_ORDER = _rank_query("order", f"""
SELECT DISTINCT pred_id, pred_name, prey_id, prey_name, rank_id, {_case_rename("rank_name", rules.ORDER_SYNONYMS)} AS rank_name
FROM (
  SELECT DISTINCT pred_id, pred_name, prey_id, prey_name, rank_id, rank_name FROM (
    SELECT *, row_number() OVER (PARTITION BY prey_id, prey_name, resolved_id, resolved_name
                                 ORDER BY pred_id ASC NULLS FIRST, pred_name ASC NULLS FIRST,
                                          rank_id ASC NULLS FIRST, rank_name ASC NULLS FIRST) AS rn
    FROM kept)
  WHERE rn = 1)
""")
PER_PREY_BREADTH_ORDER = _rank_query("order", """
SELECT pred_id, pred_name, count(DISTINCT rank_name) AS n_ranks, (SELECT count(*) FROM majority) AS n_ranks_total
FROM pp p WHERE rank_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM winners w WHERE w.prey_id IS NOT DISTINCT FROM p.prey_id AND w.prey_name IS NOT DISTINCT FROM p.prey_name
  AND w.rank_name = p.rank_name)
GROUP BY pred_id, pred_name
""")


def _substring_sql(column: str) -> str:
    expr = column
    for old, new in rules.ORDER_SYNONYMS:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr


SUBSTRING_SYNONYMS_ORDER = _rank_query("order", "SELECT DISTINCT " + ", ".join(
    f"{_substring_sql(c)} AS {c}" for c in ["pred_id", "pred_name", "prey_id", "prey_name", "rank_id", "rank_name"]
) + " FROM unrenamed")

DISPUTED_PREY_ORDER = _rank_query("order", """
SELECT v.prey_id, v.prey_name, count(*) AS n_names, w.rank_name AS winner, w.votes AS winner_votes,
       max(CASE WHEN v.rank_name <> w.rank_name THEN v.votes END) AS runner_up_votes,
       max(CASE WHEN v.rank_name <> w.rank_name THEN v.votes END) = w.votes AS tied
FROM votes v JOIN winners w ON v.prey_id IS NOT DISTINCT FROM w.prey_id AND v.prey_name IS NOT DISTINCT FROM w.prey_name
GROUP BY v.prey_id, v.prey_name, w.rank_name, w.votes HAVING count(*) >= 2
""")

BREADTH_DISTRIBUTION = _rank_query("order", """
SELECT n_ranks, count(*) AS n_predators, count(*) / (SELECT count(*) FROM breadth) AS share FROM breadth GROUP BY n_ranks
""")


def _synonym_hits(rank: str) -> str:
    mapping = rules.composed_synonyms(rules.SYNONYMS[rank])
    values = ", ".join(f"('{rank}', '{v}', '{c}')" for v, c in mapping.items())
    return (f"SELECT r.rank, r.variant, r.canonical, (SELECT count(*) FROM unrenamed u WHERE u.rank_name = r.variant) AS n_rows "
            f"FROM (VALUES {values}) AS r(rank, variant, canonical)")


SYNONYM_RULE_HITS = (
    "SELECT * FROM (" + _rank_query("order", _synonym_hits("order")) + ") UNION ALL SELECT * FROM ("
    + _rank_query("class", _synonym_hits("class")) + ")"
)

VALIDATE_RECORDS = f"""
SELECT record_id, last_seen_at, reasons FROM (
  SELECT record_id, last_seen_at, list_filter([
    CASE WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'bad_coordinates' END,
    CASE WHEN event_time > last_seen_at OR event_time = TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'bad_event_time' END,
    CASE WHEN source_id IS NULL AND source_name IS NULL THEN 'empty_source' END,
    CASE WHEN target_id IS NULL AND target_name IS NULL THEN 'empty_target' END,
    CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset' END,
    CASE WHEN interaction_type_id IS NULL THEN 'unknown_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM interaction_records))
WHERE len(reasons) > 0
"""

DUPLICATE_DELIVERIES = """
SELECT record_id, sum(c) AS n_rows, count(*) AS n_versions, count(*) > 1 AS changed,
       min(last_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at
FROM (SELECT *, count(*) AS c FROM interaction_records GROUP BY ALL)
GROUP BY record_id HAVING sum(c) > 1
"""

DATASET_CONTRIBUTION = f"""
SELECT dataset_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       sum(CASE WHEN interaction_type IN {FEEDING} THEN 1 ELSE 0 END) AS n_feeding,
       dataset_id IN (SELECT dataset_id FROM datasets) AS listed
FROM interaction_records GROUP BY dataset_id
"""

INTERACTION_TYPES_BY_DATASET = """
SELECT dataset_id, interaction_type, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM interaction_records GROUP BY dataset_id, interaction_type
"""

LATE_RECORD_REPORT = """
WITH lagging AS (
  SELECT dataset_id, greatest(coalesce(epoch_us(max(last_seen_at) OVER (
    ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(last_seen_at), 0), 0) AS lag
  FROM record_arrivals
)
SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (WHERE lag > 86400000000) AS n_late,
       max(lag) // 1000000 AS max_lag_seconds
FROM lagging GROUP BY dataset_id
"""

LATEST_RECORDS = """
SELECT record_id, dataset_id, source_id, source_name, interaction_type, target_id, target_name, last_seen_at, n_deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS n_deliveries,
             row_number() OVER (PARTITION BY record_id ORDER BY last_seen_at DESC, dataset_id DESC NULLS LAST,
               source_id DESC NULLS LAST, source_name DESC NULLS LAST, interaction_type DESC NULLS LAST,
               target_id DESC NULLS LAST, target_name DESC NULLS LAST) AS rn
      FROM interaction_records)
WHERE rn = 1
"""

RECIPROCAL_PAIRS = _with("""
SELECT source_id AS pred_id, source_name AS pred_name, target_id AS prey_id, target_name AS prey_name
FROM di WHERE interaction_type IN ('eats', 'preysOn')
INTERSECT
SELECT target_id, target_name, source_id, source_name FROM di WHERE interaction_type IN ('eatenBy', 'preyedUponBy')
""")

RAW_PREY_RICHNESS = _with("""
SELECT pred_id, pred_name, count(*) AS n_prey_terms, sum(n) AS n_edges
FROM (SELECT pred_id, pred_name, prey_id, prey_name, count(*) AS n FROM edges GROUP BY ALL)
GROUP BY pred_id, pred_name
""")

TERM_CACHE_LINEAGES = f"""
SELECT *, len(path_names) AS n_levels FROM (
  SELECT DISTINCT id, name, rank, {_split("path_ids")} AS path_ids, {_split("path_names")} AS path_names,
         {_split("path_ranks")} AS path_ranks FROM taxon_cache)
"""

_CODE_AT = len(rules.SPECIES_CODE_PREFIX) + 1
PREDATOR_SPECIES_CODES = f"""
SELECT id, species_code, species_code IS NOT NULL AS valid FROM (
  SELECT id, CASE WHEN regexp_full_match(substr(id, {_CODE_AT}), '-?[0-9]+') THEN TRY_CAST(substr(id, {_CODE_AT}) AS INTEGER) END AS species_code
  FROM (SELECT DISTINCT id FROM taxon_cache WHERE id LIKE '{rules.SPECIES_CODE_PREFIX}%'))
"""

PREY_CATEGORY_FLAGS = f"""
SELECT DISTINCT id, {_category_sql(_split("path_names"))} FROM taxon_cache
"""

CACHE_LINEAGE_DEFECTS = f"""
SELECT id, defects FROM (
  SELECT id, list_filter([
    CASE WHEN len(ids) <> len(nms) OR len(nms) <> len(rks) THEN 'length_mismatch' END,
    CASE WHEN list_bool_or(list_transform(generate_series(1, len(rks)), lambda i: rks[i] = 'order' AND coalesce(ids[i], '') = ''))
         THEN 'order_without_id' END,
    CASE WHEN list_bool_or(list_transform(generate_series(1, len(rks)), lambda i: rks[i] = 'order' AND coalesce(nms[i], '') = ''))
         THEN 'order_without_name' END,
    CASE WHEN nms[-1] IS DISTINCT FROM name OR ids[-1] IS DISTINCT FROM id THEN 'tail_mismatch' END
  ], lambda x: x IS NOT NULL) AS defects
  FROM (SELECT DISTINCT id, name, {_split("path_ids")} AS ids, {_split("path_names")} AS nms, {_split("path_ranks")} AS rks
        FROM taxon_cache))
WHERE len(defects) > 0
"""

CORRECT_NAMES = _with("""
SELECT t.term_id, t.term_name, c.corrected_name FROM terms t
JOIN (SELECT DISTINCT name, corrected_name FROM name_corrections) c ON t.term_name = c.name
""")

STRIP_STOPWORDS = """
WITH names AS (SELECT source_name AS name FROM interaction_records WHERE source_name IS NOT NULL
               UNION SELECT target_name FROM interaction_records WHERE target_name IS NOT NULL),
     sw AS (SELECT list(word) AS words FROM name_stopwords)
SELECT name, stripped_name FROM (
  SELECT name, array_to_string(list_filter(string_split(name, ' '), lambda w: NOT list_contains(words, w)), ' ') AS stripped_name
  FROM names CROSS JOIN sw)
WHERE stripped_name <> name
"""

_WHITE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]+"
NAME_CLEANUP_GAIN = _with(f"""
SELECT prey_id, prey_name, clean_name, n_entries FROM (
  SELECT u.*, c.clean_name,
         least((SELECT count(DISTINCT l.resolved_id) FROM valid_links l WHERE l.provided_name = c.clean_name), 125) AS n_entries
  FROM unmatched u JOIN cleaned c ON c.prey_name = u.prey_name)
WHERE n_entries > 0
""", f"""
unmatched AS (SELECT DISTINCT n.prey_id, n.prey_name FROM ns n WHERE n.prey_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM term_entries e WHERE e.term_id IS NOT DISTINCT FROM n.prey_id AND e.term_name IS NOT DISTINCT FROM n.prey_name)),
sw AS (SELECT list(word) AS words FROM name_stopwords),
squashed AS (SELECT DISTINCT prey_name, trim(regexp_replace(prey_name, '{_WHITE}', ' ', 'g'), ' ') AS s FROM unmatched),
stripped AS (SELECT prey_name, array_to_string(list_filter(string_split(s, ' '), lambda w: NOT list_contains(words, w)), ' ') AS st
             FROM squashed CROSS JOIN sw),
cleaned AS (SELECT s.prey_name, coalesce(c.corrected_name, s.st) AS clean_name FROM stripped s
            LEFT JOIN (SELECT DISTINCT name, corrected_name FROM name_corrections) c ON c.name = s.st)
""")

PREDATOR_RESOLUTION_OUTCOMES = _with(f"""
SELECT outcome, count(*) AS n_terms, sum(n_edges) AS n_edges FROM (
  SELECT pt.*, CASE
    WHEN EXISTS (SELECT 1 FROM term_links e WHERE e.term_id IS NOT DISTINCT FROM pt.pred_id
                 AND e.term_name IS NOT DISTINCT FROM pt.pred_name AND e.resolved_id LIKE '{rules.FISH_NAMESPACE}%') THEN 'namespace'
    WHEN EXISTS (SELECT 1 FROM term_links e WHERE e.term_id IS NOT DISTINCT FROM pt.pred_id
                 AND e.term_name IS NOT DISTINCT FROM pt.pred_name) THEN 'outside'
    ELSE 'none' END AS outcome
  FROM (SELECT pred_id, pred_name, count(*) AS n_edges FROM edges GROUP BY pred_id, pred_name) pt)
GROUP BY outcome
""")

UNRESOLVED_RATE_BY_DATASET = _with(f"""
SELECT dataset_id, count(*) AS n_prey_terms, sum(unresolved) AS n_unresolved, sum(unresolved) / count(*) AS share FROM (
  SELECT fp.*, CASE WHEN EXISTS (SELECT 1 FROM term_links e WHERE e.term_id IS NOT DISTINCT FROM fp.term_id
                                 AND e.term_name IS NOT DISTINCT FROM fp.term_name) THEN 0 ELSE 1 END AS unresolved
  FROM (SELECT DISTINCT dataset_id,
          CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_id ELSE source_id END AS term_id,
          CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_name ELSE source_name END AS term_name
        FROM interaction_records WHERE interaction_type IN {FEEDING}) fp)
GROUP BY dataset_id
""")

TOP_PREY_NAMES = _with("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, prey_name ASC) AS INTEGER) AS position, prey_name, n
FROM (SELECT prey_name, count(*) AS n FROM ns WHERE prey_name IS NOT NULL GROUP BY prey_name)
ORDER BY position LIMIT 100
""")

_BEFORE_CUTOFF = "(SELECT * FROM interaction_records WHERE last_seen_at < TIMESTAMPTZ '2022-01-01 00:00:00+00')"
BREADTH_AS_OF = _rank_query("order", "SELECT * FROM breadth", records=_BEFORE_CUTOFF)
BREADTH_DELTA = f"""
SELECT pred_id, pred_name, coalesce(b.n_ranks, 0) AS n_before, coalesce(a.n_ranks, 0) AS n_after,
       coalesce(a.n_ranks, 0) - coalesce(b.n_ranks, 0) AS delta
FROM ({BREADTH_AS_OF}) b FULL OUTER JOIN ({BREADTH_BY_ORDER}) a USING (pred_id, pred_name)
"""

CONSENSUS_LINEAGE = f"""
SELECT c.prey_id, c.prey_name, c.rank_name AS class, c.votes AS class_votes, o.rank_name AS "order", o.votes AS order_votes
FROM ({RANK_WINNERS_CLASS}) c LEFT JOIN ({RANK_WINNERS_ORDER}) o
  ON c.prey_id IS NOT DISTINCT FROM o.prey_id AND c.prey_name IS NOT DISTINCT FROM o.prey_name
"""

PREDATOR_DIET_PROFILE = f"""
SELECT pred_id, pred_name, coalesce(o.n_ranks, 0) AS n_orders, coalesce(c.n_ranks, 0) AS n_classes, m.Categories_matched AS categories_matched
FROM ({BREADTH_BY_ORDER}) o FULL OUTER JOIN ({BREADTH_BY_CLASS}) c USING (pred_id, pred_name)
LEFT JOIN ({CATEGORY_MATRIX}) m
  ON m.name = pred_name AND m.id = CASE WHEN regexp_full_match(CASE WHEN pred_id LIKE '{rules.SPECIES_CODE_PREFIX}%'
        THEN substr(pred_id, {_CODE_AT}) ELSE pred_id END, '-?[0-9]+')
     THEN TRY_CAST(CASE WHEN pred_id LIKE '{rules.SPECIES_CODE_PREFIX}%' THEN substr(pred_id, {_CODE_AT}) ELSE pred_id END AS INTEGER) END
"""

STREAMING_EDGE_INTAKE = ORIENTED_EDGES
STREAMING_BREADTH_BY_ORDER = BREADTH_BY_ORDER

STREAMING_DAILY_FEEDING_COUNTS = f"""
SELECT CAST(timezone('UTC', last_seen_at) AS DATE) AS day, count(*) AS n_rows,
       sum(CASE WHEN interaction_type IN {FEEDING} THEN 1 ELSE 0 END) AS n_feeding, count(DISTINCT record_id) AS n_records
FROM interaction_records GROUP BY 1
"""

STREAMING_UNMATCHED_PREY_COUNTS = _with(f"""
SELECT day, count(*) AS n_feeding, sum(unresolved) AS n_unresolved FROM (
  SELECT CAST(timezone('UTC', last_seen_at) AS DATE) AS day,
         CASE WHEN EXISTS (SELECT 1 FROM term_links e WHERE e.term_id IS NOT DISTINCT FROM fp.term_id
                           AND e.term_name IS NOT DISTINCT FROM fp.term_name) THEN 0 ELSE 1 END AS unresolved
  FROM (SELECT last_seen_at,
          CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_id ELSE source_id END AS term_id,
          CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_name ELSE source_name END AS term_name
        FROM interaction_records WHERE interaction_type IN {FEEDING}) fp)
GROUP BY day
""")

STREAMING_DATASET_ACTIVITY = """
WITH m AS (SELECT *, CAST(date_trunc('month', timezone('UTC', last_seen_at)) AS DATE) AS month FROM interaction_records),
rows AS (SELECT dataset_id, month, count(*) AS n_rows FROM m GROUP BY dataset_id, month),
firsts AS (SELECT record_id, min(last_seen_at) AS f FROM interaction_records GROUP BY record_id),
new AS (SELECT m.dataset_id, m.month, count(DISTINCT m.record_id) AS n FROM m JOIN firsts
          ON m.record_id = firsts.record_id AND m.last_seen_at = firsts.f GROUP BY m.dataset_id, m.month)
SELECT rows.dataset_id, rows.month, rows.n_rows, coalesce(new.n, 0) AS n_new_records
FROM rows LEFT JOIN new ON rows.dataset_id = new.dataset_id AND rows.month = new.month
"""

INTERACTION_UPSERT = """
SELECT source_id, source_name, interaction_type, target_id, target_name, min(last_seen_at) AS first_seen_at,
       max(last_seen_at) AS last_seen_at, count(DISTINCT record_id) AS n_records
FROM interaction_records GROUP BY source_id, source_name, interaction_type, target_id, target_name
"""

INCREMENTAL_CATEGORY_MATRIX = CATEGORY_MATRIX

PREY_RANK_COVERAGE = _with("""
SELECT pt.prey_id, pt.prey_name,
       EXISTS (SELECT 1 FROM term_entries e WHERE e.term_id IS NOT DISTINCT FROM pt.prey_id
               AND e.term_name IS NOT DISTINCT FROM pt.prey_name) AS has_entry,
       EXISTS (SELECT 1 FROM rk WHERE rk.term_id IS NOT DISTINCT FROM pt.prey_id AND rk.term_name IS NOT DISTINCT FROM pt.prey_name
               AND rk.o IS NOT NULL) AS has_order,
       EXISTS (SELECT 1 FROM rk WHERE rk.term_id IS NOT DISTINCT FROM pt.prey_id AND rk.term_name IS NOT DISTINCT FROM pt.prey_name
               AND rk.c IS NOT NULL) AS has_class
FROM (SELECT DISTINCT prey_id, prey_name FROM ns) pt
""", f"""
rk AS (SELECT term_id, term_name,
         nullif({_split("path_names")}[list_position({_split("path_ranks")}, 'order')], '') AS o,
         nullif({_split("path_names")}[list_position({_split("path_ranks")}, 'class')], '') AS c
       FROM term_entries)
""")

# Records that support a predator's majority order, and what is counted over them.
_SUPPORT = f"""
{_rank_ctes("order")},
given AS (
  SELECT *, CASE WHEN interaction_type IN ('eats', 'preysOn') THEN source_id ELSE target_id END AS given_id,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN source_name ELSE target_name END AS given_name,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_id ELSE source_id END AS prey_id,
         CASE WHEN interaction_type IN ('eats', 'preysOn') THEN target_name ELSE source_name END AS prey_name
  FROM recs WHERE interaction_type IN {FEEDING}),
support AS (
  SELECT g.*, p.pred_id, p.pred_name, p.rank_name FROM given g
  JOIN term_entries e ON g.given_id IS NOT DISTINCT FROM e.term_id AND g.given_name IS NOT DISTINCT FROM e.term_name
  JOIN pp p ON p.pred_id = e.resolved_id AND p.pred_name = e.resolved_name AND {_ns("p", "g", ["prey_id", "prey_name"])}
  WHERE p.rank_id IS NOT NULL AND p.rank_name IN (SELECT rank_name FROM majority))"""
DIET_EVIDENCE_BY_ORDER = _with("""
SELECT pred_id, pred_name, rank_name, count(DISTINCT record_id) AS n_records, count(DISTINCT dataset_id) AS n_datasets,
       count(DISTINCT (prey_id, prey_name)) AS n_prey_terms, count(DISTINCT reference_citation) AS n_references
FROM support GROUP BY pred_id, pred_name, rank_name
""", _SUPPORT)
BREADTH_BY_LATITUDE_BAND = _with("""
SELECT band_south, count(*) AS n_predators, any_value(n_orders) AS n_orders, avg(breadth) AS mean_breadth
FROM (SELECT band_south, pred_id, pred_name, count(DISTINCT rank_name) AS breadth FROM banded GROUP BY ALL)
JOIN (SELECT band_south, count(DISTINCT rank_name) AS n_orders FROM banded GROUP BY ALL) USING (band_south)
GROUP BY band_south
""", _SUPPORT + """,
banded AS (SELECT *, CASE WHEN latitude = 90 THEN 80 ELSE CAST(floor(latitude / 10) AS INTEGER) * 10 END AS band_south
           FROM support WHERE latitude >= -90 AND latitude <= 90)""")
PREDATOR_ENVIRONMENT = _with("""
SELECT b.pred_id, b.pred_name, b.n_ranks,
       (SELECT count(DISTINCT record_id) FROM support s WHERE s.pred_id = b.pred_id AND s.pred_name = b.pred_name) AS n_records,
       (SELECT avg(abs(latitude)) FROM (SELECT DISTINCT pred_id, pred_name, record_id, latitude FROM support
        WHERE latitude >= -90 AND latitude <= 90) s WHERE s.pred_id = b.pred_id AND s.pred_name = b.pred_name) AS mean_abs_latitude,
       (SELECT avg(depth_m) FROM (SELECT DISTINCT pred_id, pred_name, record_id, depth_m FROM support
        WHERE depth_m >= 0 AND depth_m <= 11000) s WHERE s.pred_id = b.pred_id AND s.pred_name = b.pred_name) AS mean_depth_m
FROM breadth b
""", _SUPPORT)
STUDY_SOURCES = _with("""
SELECT s.dataset_id, s.reference_citation, s.reference_doi, any_value(d.citation) AS dataset_citation, any_value(d.doi) AS dataset_doi,
       count(DISTINCT s.record_id) AS n_records, count(DISTINCT (s.pred_id, s.pred_name)) AS n_predators
FROM support s LEFT JOIN datasets d ON s.dataset_id = d.dataset_id GROUP BY ALL
""", _SUPPORT)


def breadth_without(dataset_id: str) -> str:
    """The order breadth of all records but those of one dataset."""
    others = "(SELECT * FROM interaction_records WHERE dataset_id <> '" + dataset_id.replace("'", "''") + "')"
    return _with("SELECT * FROM breadth", _rank_ctes("order"), records=others)


OBSERVED_ORDERS = _with("""
SELECT n.pred_id, n.pred_name, w.rank_name, count(*) AS n FROM ns n JOIN winners w
ON n.prey_id IS NOT DISTINCT FROM w.prey_id AND n.prey_name IS NOT DISTINCT FROM w.prey_name GROUP BY ALL
""", _rank_ctes("order"))

CATEGORY_MATRIX_AFTER_CLASS_VOTE = _with(f"""
SELECT id, name, {', '.join(rules.CATEGORY_NAMES)}, 29 AS Categories_total, CAST({' + '.join(rules.CATEGORY_NAMES)} AS INTEGER) AS Categories_matched
FROM (SELECT id, name, {', '.join(f"max(CASE WHEN outvoted THEN 0 ELSE {n} END) AS {n}" for n in rules.CATEGORY_NAMES)} FROM judged GROUP BY id, name)
""", f"""{_matrix_ctes()}, {_rank_ctes("class")},
renamed AS (
  SELECT n.pred_id, n.pred_name, w.rank_name AS winner, {_case_rename("r.rank_name", rules.SYNONYMS["class"])} AS class_name,
         list_transform(r.nms, lambda part: {_case_rename("part", rules.SYNONYMS["class"])}) AS parts
  FROM ns n JOIN ranked_entries r ON n.prey_id IS NOT DISTINCT FROM r.term_id AND n.prey_name IS NOT DISTINCT FROM r.term_name
  LEFT JOIN winners w ON {_ns("w", "n", ["prey_id", "prey_name"])}
  WHERE r.resolved_id NOT IN (SELECT resolved_id FROM amb)),
judged AS (
  SELECT m.id, m.name, coalesce(r.class_name <> r.winner, false) AS outvoted, {_category_sql("r.parts")}
  FROM renamed r JOIN matrix m ON r.pred_name = m.name
   AND m.id = TRY_CAST(CASE WHEN r.pred_id LIKE '{rules.SPECIES_CODE_PREFIX}%' THEN substr(r.pred_id, {_CODE_AT}) ELSE r.pred_id END AS INTEGER))
""")

# The same job with each name cleaned before it is looked up: only the terms' links differ.
_CLEANED = f"""
sw AS (SELECT list(word) AS words FROM name_stopwords),
fixes AS (SELECT DISTINCT name, corrected_name FROM name_corrections),
stripped AS (SELECT term_name, array_to_string(list_filter(string_split(trim(regexp_replace(term_name, '{_WHITE}', ' ', 'g'), ' '), ' '),
                                                           lambda w: NOT list_contains(words, w)), ' ') AS st
             FROM (SELECT DISTINCT term_name FROM terms WHERE term_name IS NOT NULL) CROSS JOIN sw),
cleaned AS (SELECT s.term_name, nullif(coalesce(c.corrected_name, s.st), '') AS clean_name FROM stripped s LEFT JOIN fixes c ON c.name = s.st),
cand AS ("""
BREADTH_BY_ORDER_CLEANED_NAMES = _with("SELECT * FROM breadth", _rank_ctes("order")).replace("cand AS (", _CLEANED.lstrip()).replace(
    "JOIN valid_links l ON l.provided_name = t.term_name", "JOIN cleaned c ON c.term_name = t.term_name JOIN valid_links l ON l.provided_name = c.clean_name")

ORDER_NAME_CROSSWALK = _with("""
SELECT c.*, n_terms / (SELECT count(DISTINCT (t.prey_id, t.prey_name)) FROM named t JOIN named o ON PREY_EQUAL
                       WHERE t.scheme = scheme_a AND t.rank_name = order_a AND o.scheme = scheme_b) AS share
FROM (SELECT t.scheme AS scheme_a, t.rank_name AS order_a, o.scheme AS scheme_b, o.rank_name AS order_b, count(*) AS n_terms
      FROM named t JOIN named o ON t.scheme <> o.scheme AND PREY_EQUAL GROUP BY ALL) c
""".replace("PREY_EQUAL", _ns("o", "t", ["prey_id", "prey_name"])), _rank_ctes("order") + """,
named AS (SELECT DISTINCT prey_id, prey_name, split_part(rank_id, ':', 1) AS scheme, rank_name FROM unrenamed WHERE rank_id IS NOT NULL)""")

BREADTH_BY_PREDATOR_LINEAGE = _with("""
SELECT a.*, (SELECT count(DISTINCT rank_name) FROM pred_major m JOIN taxa t USING (pred_id, pred_name)
             WHERE (t.ancestor_id, t.ancestor_name, t.ancestor_rank) = (a.ancestor_id, a.ancestor_name, a.ancestor_rank)) AS n_orders, mean_breadth
FROM (SELECT ancestor_id, ancestor_name, ancestor_rank, count(*) AS n_predators FROM taxa GROUP BY ALL) a
JOIN (SELECT ancestor_id, ancestor_name, ancestor_rank, avg(n_ranks) AS mean_breadth FROM taxa GROUP BY ALL)
  USING (ancestor_id, ancestor_name, ancestor_rank)
""", _rank_ctes("order") + f""",
parts AS (SELECT id, {_split("path_ids")} AS ids, {_split("path_names")} AS nms, {_split("path_ranks")} AS rks FROM cache1),
taxa AS (SELECT DISTINCT b.pred_id, b.pred_name, b.n_ranks, ids[i] AS ancestor_id, coalesce(nms[i], '') AS ancestor_name, coalesce(rks[i], '') AS ancestor_rank
         FROM breadth b JOIN (SELECT *, unnest(range(1, len(ids) + 1)) AS i FROM parts) p ON p.id = b.pred_id WHERE ids[i] NOT IN ('', b.pred_id))""")

DIET_TAXONOMIC_SPREAD = _with("""
SELECT a.pred_id, a.pred_name, a.scheme, any_value(a.n) AS n_entries,
       avg(len(a.ids) + len(b.ids) - 2 * len(list_filter(range(1, least(len(a.ids), len(b.ids)) + 1),
           lambda i: a.ids[1:i] = b.ids[1:i] AND NOT list_contains(a.ids[1:i], '')))) AS mean_distance
FROM prey a JOIN prey b ON a.pred_id = b.pred_id AND a.pred_name = b.pred_name AND a.scheme = b.scheme AND a.resolved_id < b.resolved_id
GROUP BY a.pred_id, a.pred_name, a.scheme
""", f"""
prey AS (SELECT *, count(*) OVER (PARTITION BY pred_id, pred_name, scheme) AS n FROM (
  SELECT DISTINCT pred_id, pred_name, resolved_id, split_part(resolved_id, ':', 1) AS scheme, {_split("path_ids")} AS ids FROM path_links))""")

LOOKUP_DICTIONARY = f"""
WITH valid AS (SELECT * FROM taxon_links WHERE resolved_id IN (SELECT id FROM taxon_cache)),
pairs AS (SELECT DISTINCT 'id' AS lookup_by, provided_id AS term, resolved_id FROM valid WHERE provided_id IS NOT NULL
          UNION ALL SELECT DISTINCT 'name', provided_name, resolved_id FROM valid WHERE provided_name IS NOT NULL)
SELECT lookup_by, term, resolved_id, name, rank, path_ids, path_names, path_ranks
FROM (SELECT *, row_number() OVER (PARTITION BY lookup_by, term ORDER BY resolved_id) AS place FROM pairs)
JOIN (SELECT DISTINCT id, name, rank, path_ids, path_names, path_ranks FROM taxon_cache) ON id = resolved_id
WHERE place <= {rules.MAX_LINKS_PER_TERM}
"""
