"""DuckDB SQL stating what the named jobs return, over views named after the
input tables. Tests run each statement next to the Spark job and compare.

The statements are written for clarity, not speed: self-joins count shared
tokens by joining every token, which is fine for small test tables.
"""

from __future__ import annotations

# Current version of each record: latest modified_at, then delivered_at,
# then greatest title with null lowest.
CURRENT = (
    "cur AS (SELECT * FROM bib_records QUALIFY row_number() OVER ("
    "PARTITION BY rec_id ORDER BY modified_at DESC, delivered_at DESC, title DESC NULLS LAST) = 1)"
)

# Whitespace runs: ASCII whitespace with VT, Unicode separators, U+001C..U+001F, NEL.
WHITESPACE_RE2 = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+"


def clean(col: str) -> str:
    # Java lowercases İ to i + U+0307 and a word-final Σ to ς; DuckDB's lower
    # does neither, so both are spelt out before lowering.
    stripped = f"regexp_replace({col}, '[\\p{{P}}[:punct:]]', '', 'g')"
    dotted = f"replace({stripped}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\p{{L}})Σ($|[^\\p{{L}}])', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def words(col: str) -> str:
    return f"list_filter(string_split_regex({clean(col)}, '{WHITESPACE_RE2}'), lambda x: x <> '')"


def _recs(exclude_www: bool) -> str:
    where = "WHERE kind <> 'www'" if exclude_www else ""
    return (
        f"recs AS (SELECT rec_id, t, len(t) AS n FROM (SELECT rec_id, list_distinct({words('title')}) AS t "
        f"FROM cur {where}) WHERE len(t) > 0)"
    )


def _exact_pairs(tau_filter: str, exclude_www: bool = True) -> str:
    return (
        f"WITH {CURRENT}, {_recs(exclude_www)}, "
        "post AS (SELECT rec_id, n, unnest(t) AS tok FROM recs), "
        "ov AS (SELECT a.rec_id AS id_a, b.rec_id AS id_b, a.n AS na, b.n AS nb, count(*) AS o "
        "FROM post a JOIN post b ON a.tok = b.tok AND a.rec_id < b.rec_id GROUP BY ALL) "
        f"SELECT id_a, id_b, o / (na + nb - o) AS similarity FROM ov WHERE {tau_filter}"
    )


READ_CORPUS_SQL = f"WITH {CURRENT} SELECT rec_id, title AS text FROM cur"

NORMALIZE_TITLES_SQL = f"WITH {CURRENT} SELECT rec_id, {clean('title')} AS clean_text FROM cur"

TOKENIZE_TITLES_SQL = (
    f"WITH {CURRENT}, w AS (SELECT rec_id, {words('title')} AS tokens FROM cur) "
    "SELECT rec_id, tokens, coalesce(len(tokens), 0)::INT AS n_tokens, "
    "coalesce(len(list_distinct(tokens)), 0)::INT AS n_distinct FROM w"
)

TOKEN_FREQUENCIES_SQL = (
    f"WITH {CURRENT}, {_recs(False)} "
    "SELECT tok AS token, count(*) AS n_records FROM (SELECT unnest(t) AS tok FROM recs) GROUP BY tok"
)

TOKEN_SIGNATURES_SQL = (
    f"WITH {CURRENT}, {_recs(False)} SELECT DISTINCT unnest(t) AS sig, rec_id FROM recs"
)

# Prefix length p = n - ceil(τ·n) + 1 with τ·n in exact decimals.
PREFIX_SIGNATURES_SQL = (
    f"WITH {CURRENT}, {_recs(False)} "
    "SELECT DISTINCT unnest(list_sort(t)[1:(n - ceil(0.6::DECIMAL(12,9) * n) + 1)::INT]) AS sig, rec_id FROM recs"
)

POSTING_LISTS_SQL = (
    f"WITH {CURRENT}, {_recs(False)}, p AS (SELECT DISTINCT unnest(t) AS sig, rec_id FROM recs) "
    "SELECT sig, list_sort(list(rec_id)) AS rec_ids, count(*) AS n_postings FROM p GROUP BY sig"
)

DROP_FREQUENT_SIGNATURES_SQL = (
    f"WITH {CURRENT}, {_recs(False)}, p AS (SELECT DISTINCT unnest(t) AS sig, rec_id FROM recs) "
    "SELECT sig, rec_id FROM p WHERE sig IN (SELECT sig FROM p GROUP BY sig HAVING count(*) <= 9)"
)

EXACT_DUPLICATE_TITLES_SQL = (
    f"WITH {CURRENT}, {_recs(False)} "
    "SELECT array_to_string(list_sort(t), ' ') AS title_key, count(*) AS n_records, "
    "list_sort(list(rec_id)) AS rec_ids FROM recs GROUP BY 1 HAVING count(*) >= 2"
)

SIGNATURE_PROFILE_SQL = (
    f"WITH {CURRENT}, {_recs(False)}, g AS (SELECT n, count(*) AS n_records FROM recs GROUP BY n), "
    "taus AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]) AS tau) "
    "SELECT tau::DOUBLE AS tau, n::INT AS n, n_records, "
    "(n - ceil(tau::DECIMAL(12,9) * n) + 1)::INT AS prefix_len, "
    "least(n, ceil((1.0::DOUBLE - tau::DOUBLE) / tau::DOUBLE * n) + 1)::INT AS segments, "
    "n / least(n, ceil((1.0::DOUBLE - tau::DOUBLE) / tau::DOUBLE * n) + 1) AS mean_segment_len "
    "FROM g, taus"
)

PREFIX_SELF_JOIN_SQL = _exact_pairs("o / (na + nb - o) >= 0.6::DOUBLE")
TOKEN_SELF_JOIN_SQL = PREFIX_SELF_JOIN_SQL

COUNT_JOIN_PAIRS_SQL = (
    "WITH pairs AS (" + _exact_pairs("o / (na + nb - o) >= 0.5::DOUBLE") + "), "
    "taus AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS tau) "
    "SELECT tau, count(id_a) AS n_pairs FROM taus LEFT JOIN pairs ON similarity >= tau GROUP BY tau"
)

CAPPED_TOKEN_SELF_JOIN_SQL = (
    f"WITH {CURRENT}, {_recs(False)}, "
    "post AS (SELECT rec_id, n, unnest(t) AS tok FROM recs), "
    "ok AS (SELECT tok FROM post GROUP BY tok HAVING count(*) <= 9), "
    "ov AS (SELECT a.rec_id AS id_a, b.rec_id AS id_b, a.n AS na, b.n AS nb, count(*) AS o "
    "FROM post a JOIN post b ON a.tok = b.tok AND a.rec_id < b.rec_id GROUP BY ALL), "
    "shared AS (SELECT DISTINCT a.rec_id AS id_a, b.rec_id AS id_b FROM post a JOIN post b "
    "ON a.tok = b.tok AND a.rec_id < b.rec_id WHERE a.tok IN (SELECT tok FROM ok)) "
    "SELECT id_a, id_b, o / (na + nb - o) AS similarity FROM ov JOIN shared USING (id_a, id_b) "
    "WHERE o / (na + nb - o) >= 0.6::DOUBLE"
)

CANDIDATE_PAIRS_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, "
    "p AS (SELECT DISTINCT unnest(list_sort(t)[1:(n - ceil(0.6::DECIMAL(12,9) * n) + 1)::INT]) AS sig, rec_id FROM recs) "
    "SELECT DISTINCT a.rec_id AS id_a, b.rec_id AS id_b FROM p a JOIN p b ON a.sig = b.sig AND a.rec_id < b.rec_id"
)

DOCUMENTS_NEAR_COPIES_SQL = (
    f"WITH d AS (SELECT doc_id, list_distinct({words('text')}) AS t FROM documents), "
    "recs AS (SELECT doc_id, t, len(t) AS n FROM d WHERE len(t) > 0), "
    "post AS (SELECT doc_id, n, unnest(t) AS tok FROM recs), "
    "ov AS (SELECT a.doc_id AS id_a, b.doc_id AS id_b, a.n AS na, b.n AS nb, count(*) AS o "
    "FROM post a JOIN post b ON a.tok = b.tok AND a.doc_id < b.doc_id GROUP BY ALL) "
    "SELECT id_a, id_b, o / (na + nb - o) AS similarity FROM ov WHERE o / (na + nb - o) >= 0.8::DOUBLE"
)


def segments(words_col: str, n_col: str, tau: float) -> str:
    """Segments of a token list at τ: m contiguous runs, m in doubles, the
    first n mod m one token longer, each joined by a space."""
    m = f"least({n_col}, ceil((1.0::DOUBLE - {tau}::DOUBLE) / {tau}::DOUBLE * {n_col}) + 1)::INT"
    return (
        f"(SELECT list_transform(range(mm), lambda i: array_to_string("
        f"{words_col}[i * (nn // mm) + least(i, nn % mm) + 1 : i * (nn // mm) + least(i, nn % mm) + (nn // mm) + (i < nn % mm)::INT], ' ')) "
        f"FROM (SELECT {n_col} AS nn, {m} AS mm))"
    )


STOP_WORD_LIST = "['a', 'an', 'the', 'in', 'on', 'at', 'for', 'with', 'to', 'from']"

# One row per request: τ null means 0.8, method trimmed and lowercased.
REQUESTS = (
    "req AS (SELECT request_id, any_value(query) AS query, any_value(coalesce(tau, 0.8)) AS tau, "
    "any_value(lower(trim(method))) AS method FROM search_requests GROUP BY request_id), "
    f"rq AS (SELECT request_id, tau, method, {words('query')} AS qw, list_distinct({words('query')}) AS qt "
    "FROM req WHERE tau > 0 AND tau <= 1), "
    "rq2 AS (SELECT request_id, tau, method, qw, qt, len(qt) AS qn FROM rq WHERE len(qt) > 0)"
)

_SCORED = (
    "scored AS (SELECT r.request_id, c.rec_id, "
    "len(list_intersect(r.qt, c.t)) / (r.qn + c.n - len(list_intersect(r.qt, c.t))) AS similarity, r.tau "
    "FROM rq2 r CROSS JOIN recs c)"
)

SCAN_SELECT_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, {REQUESTS}, {_SCORED} "
    "SELECT request_id, rec_id, similarity FROM scored WHERE similarity >= tau"
)
TOKEN_SELECT_SQL = SCAN_SELECT_SQL

PREFIX_SELECT_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, {REQUESTS}, {_SCORED} "
    "SELECT request_id, rec_id, similarity FROM scored WHERE similarity >= tau AND tau >= 0.6"
)

SEGMENT_SELECT_SQL = (
    f"WITH {CURRENT}, recw AS (SELECT rec_id, {words('title')} AS w FROM cur WHERE kind <> 'www'), "
    "recs AS (SELECT rec_id, w, list_distinct(w) AS t, len(list_distinct(w)) AS n FROM recw WHERE len(w) > 0), "
    f"{REQUESTS}, {_SCORED}, "
    f"rseg AS (SELECT DISTINCT rec_id, unnest({segments('w', 'len(w)', 0.6)}) AS sig FROM recs), "
    f"qseg AS (SELECT DISTINCT request_id, unnest({segments('qw', 'len(qw)', 0.6)}) AS sig FROM rq2 WHERE tau >= 0.6), "
    "shared AS (SELECT DISTINCT request_id, rec_id FROM qseg JOIN rseg USING (sig) "
    f"WHERE NOT list_contains({STOP_WORD_LIST}, sig)) "
    "SELECT request_id, rec_id, similarity FROM scored JOIN shared USING (request_id, rec_id) WHERE similarity >= tau"
)

# Titles with their word lists (repeats kept) for the segment statements.
_SEG_RECS = (
    f"recw AS (SELECT rec_id, {words('title')} AS w FROM cur WHERE kind <> 'www'), "
    "recs AS (SELECT rec_id, w, list_distinct(w) AS t, len(list_distinct(w)) AS n FROM recw WHERE len(w) > 0), "
    "post AS (SELECT rec_id, n, unnest(t) AS tok FROM recs), "
    "ov AS (SELECT a.rec_id AS id_a, b.rec_id AS id_b, a.n AS na, b.n AS nb, count(*) AS o "
    "FROM post a JOIN post b ON a.tok = b.tok AND a.rec_id < b.rec_id GROUP BY ALL), "
    "pairs AS (SELECT id_a, id_b, o / (na + nb - o) AS similarity FROM ov)"
)

SEGMENT_SELF_JOIN_SQL = (
    f"WITH {CURRENT}, {_SEG_RECS}, "
    f"rseg AS (SELECT DISTINCT rec_id, unnest({segments('w', 'len(w)', 0.6)}) AS sig FROM recs), "
    f"seg AS (SELECT * FROM rseg WHERE NOT list_contains({STOP_WORD_LIST}, sig)) "
    "SELECT DISTINCT p.id_a, p.id_b, p.similarity FROM pairs p "
    "JOIN seg x ON x.rec_id = p.id_a JOIN seg y ON y.rec_id = p.id_b AND y.sig = x.sig "
    "WHERE p.similarity >= 0.6::DOUBLE"
)

SEGMENT_JOIN_RECALL_SQL = (
    f"WITH {CURRENT}, {_SEG_RECS}, "
    "grid AS (SELECT unnest([0.6, 0.7, 0.8, 0.9])::DOUBLE AS tau), "
    "ex AS (SELECT g.tau, p.id_a, p.id_b FROM pairs p JOIN grid g ON p.similarity >= g.tau), "
    f"rseg AS (SELECT DISTINCT g.tau, rec_id, unnest({segments('w', 'len(w)', 'g.tau')}) AS sig "
    "FROM recs CROSS JOIN grid g), "
    f"seg AS (SELECT * FROM rseg WHERE NOT list_contains({STOP_WORD_LIST}, sig)), "
    "sp AS (SELECT DISTINCT e.tau, e.id_a, e.id_b FROM ex e "
    "JOIN seg x ON x.tau = e.tau AND x.rec_id = e.id_a "
    "JOIN seg y ON y.tau = e.tau AND y.rec_id = e.id_b AND y.sig = x.sig), "
    "ce AS (SELECT tau, count(*) AS c FROM ex GROUP BY tau), "
    "cs AS (SELECT tau, count(*) AS c FROM sp GROUP BY tau) "
    "SELECT g.tau, coalesce(ce.c, 0)::BIGINT AS exact_pairs, coalesce(cs.c, 0)::BIGINT AS segment_pairs, "
    "CASE WHEN coalesce(ce.c, 0) > 0 THEN coalesce(cs.c, 0) / ce.c END AS recall "
    "FROM grid g LEFT JOIN ce USING (tau) LEFT JOIN cs USING (tau)"
)

NUMBER_MATCHES_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, {REQUESTS}, {_SCORED} "
    "SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, rec_id) AS match_no, "
    "rec_id, similarity FROM scored WHERE similarity >= tau"
)

TOP_K_MATCHES_SQL = (
    "SELECT request_id, match_no::INT AS rank, rec_id, similarity FROM (" + NUMBER_MATCHES_SQL + ") WHERE match_no <= 10"
)

LIST_MEASURE_SCAN_SELECT_SQL = (
    f"WITH {CURRENT}, recw AS (SELECT rec_id, {words('title')} AS w FROM cur WHERE kind <> 'www'), "
    f"{REQUESTS}, s AS (SELECT r.request_id, c.rec_id, r.tau, "
    "len(list_filter(c.w, lambda x: list_contains(r.qw, x))) AS i, len(c.w) AS nr, len(r.qw) AS nq "
    "FROM rq2 r CROSS JOIN recw c WHERE len(c.w) > 0) "
    "SELECT request_id, rec_id, i / (nr + nq - i) AS score FROM s WHERE i / (nr + nq - i) >= tau"
)

# Rarest-first prefixes: frequency over the corpus, then code point.
_RAREST = (
    "freq AS (SELECT tok, count(*) AS f FROM (SELECT unnest(t) AS tok FROM recs) GROUP BY tok), "
    "rpos AS (SELECT rec_id, n, tok, row_number() OVER (PARTITION BY rec_id ORDER BY coalesce(f, 0), tok) - 1 AS pos "
    "FROM (SELECT rec_id, n, unnest(t) AS tok FROM recs) LEFT JOIN freq USING (tok)), "
    "rpre AS (SELECT rec_id, tok AS sig FROM rpos WHERE pos < n - ceil(0.6::DECIMAL(12,9) * n) + 1), "
    "qpos AS (SELECT request_id, qn, tau, tok, row_number() OVER (PARTITION BY request_id ORDER BY coalesce(f, 0), tok) - 1 AS pos "
    "FROM (SELECT request_id, qn, tau, unnest(qt) AS tok FROM rq2) LEFT JOIN freq USING (tok)), "
    "qpre AS (SELECT request_id, tok AS sig, tau FROM qpos WHERE pos < qn - ceil(tau::DECIMAL(12,9) * qn) + 1)"
)

CANDIDATE_RECORDS_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, {REQUESTS}, {_RAREST} "
    "SELECT DISTINCT request_id, rec_id FROM qpre JOIN rpre USING (sig) WHERE tau >= 0.6"
)

LOOKUP_POSTINGS_SQL = (
    f"WITH {CURRENT}, {_recs(True)}, {REQUESTS}, {_RAREST} "
    "SELECT DISTINCT request_id, sig, rec_id FROM qpre JOIN rpre USING (sig)"
)

REQUEST_FILTER_REPORT_SQL = (
    f"WITH {CURRENT}, recw AS (SELECT rec_id, {words('title')} AS w FROM cur WHERE kind <> 'www'), "
    "recs AS (SELECT rec_id, w, list_distinct(w) AS t, len(list_distinct(w)) AS n FROM recw WHERE len(w) > 0), "
    f"{REQUESTS}, {_SCORED}, "
    "base AS (SELECT request_id FROM req WHERE tau >= 0.6 AND tau <= 1), "
    "tc AS (SELECT request_id, count(DISTINCT rec_id) AS c FROM (SELECT request_id, unnest(qt) AS tok FROM rq2) "
    "JOIN (SELECT rec_id, unnest(t) AS tok FROM recs) USING (tok) GROUP BY request_id), "
    "rp AS (SELECT rec_id, unnest(list_sort(t)[1:(n - ceil(0.6::DECIMAL(12,9) * n) + 1)::INT]) AS sig FROM recs), "
    "qp AS (SELECT request_id, unnest(list_sort(qt)[1:(qn - ceil(tau::DECIMAL(12,9) * qn) + 1)::INT]) AS sig FROM rq2), "
    "pc AS (SELECT request_id, count(DISTINCT rec_id) AS c FROM qp JOIN rp USING (sig) GROUP BY request_id), "
    f"rseg AS (SELECT rec_id, unnest({segments('w', 'len(w)', 0.6)}) AS sig FROM recs), "
    f"qseg AS (SELECT request_id, unnest({segments('qw', 'len(qw)', 0.6)}) AS sig FROM rq2), "
    "sc AS (SELECT request_id, count(DISTINCT rec_id) AS c FROM qseg JOIN rseg USING (sig) "
    f"WHERE NOT list_contains({STOP_WORD_LIST}, sig) GROUP BY request_id), "
    "mc AS (SELECT request_id, count(*) AS c FROM scored WHERE similarity >= tau GROUP BY request_id) "
    "SELECT b.request_id, coalesce(tc.c, 0) AS token_cands, coalesce(pc.c, 0) AS prefix_cands, "
    "coalesce(sc.c, 0) AS segment_cands, coalesce(mc.c, 0) AS matches FROM base b "
    "LEFT JOIN tc USING (request_id) LEFT JOIN pc USING (request_id) LEFT JOIN sc USING (request_id) "
    "LEFT JOIN mc USING (request_id)"
)

# Route: scan, token and prefix return the exact matches; segment only those
# that also share a segment; prefix and segment need τ ≥ 0.6.
ROUTE_SEARCH_REQUESTS_SQL = (
    f"WITH {CURRENT}, recw AS (SELECT rec_id, {words('title')} AS w FROM cur WHERE kind <> 'www'), "
    "recs AS (SELECT rec_id, w, list_distinct(w) AS t, len(list_distinct(w)) AS n FROM recw WHERE len(w) > 0), "
    f"{REQUESTS}, {_SCORED}, "
    "meth AS (SELECT request_id, CASE WHEN method = 'traditional' THEN 'token' ELSE method END AS method FROM rq2), "
    f"rseg AS (SELECT DISTINCT rec_id, unnest({segments('w', 'len(w)', 0.6)}) AS sig FROM recs), "
    f"qseg AS (SELECT DISTINCT request_id, unnest({segments('qw', 'len(qw)', 0.6)}) AS sig FROM rq2), "
    "shared AS (SELECT DISTINCT request_id, rec_id FROM qseg JOIN rseg USING (sig) "
    f"WHERE NOT list_contains({STOP_WORD_LIST}, sig)), "
    "ok AS (SELECT s.request_id, m.method, s.rec_id, s.similarity FROM scored s JOIN meth m USING (request_id) "
    "WHERE s.similarity >= s.tau AND (m.method IN ('scan', 'token') OR (m.method = 'prefix' AND s.tau >= 0.6) "
    "OR (m.method = 'segment' AND s.tau >= 0.6 AND (s.request_id, s.rec_id) IN (SELECT (request_id, rec_id) FROM shared)))) "
    "SELECT request_id, method, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, rec_id) AS match_no, "
    "rec_id, similarity FROM ok"
)
