"""Reference SQL (DuckDB dialect) stating what the jobs return, used as a test oracle.

Each constant is one query over views named like the tables (``book_reviews``,
``review_lines``, ``basket_lines`` ...). They compute the same results by the plainest
route: a self-join per reader for pairs, ``row_number`` for ranks, list functions for
the multiset overlap.
"""

from __future__ import annotations

# ---- fragments -----------------------------------------------------------------------

TAB = "chr(9)"


def _quote(x: str) -> str:
    """CSV-quote a title when it holds a comma or a double quote."""
    return (f"(CASE WHEN strpos({x}, ',') > 0 OR strpos({x}, '\"') > 0 "
            f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END)")


def _unquote(x: str) -> str:
    """Remove wrapping quotes; doubled quotes inside become one."""
    return (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")


def _split(x: str) -> str:
    """Split at commas outside double quotes."""
    return f"regexp_extract_all({x} || ',', '((?:[^,\"]|\"[^\"]*\")*),', 1)"


def _jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _nows(x: str) -> str:
    return f"regexp_replace({x}, '[ \\t\\n\\x0B\\f\\r]+', '', 'g')"


def _bucket(key: str) -> str:
    return f"(CAST(concat('0x', substr(md5(concat('42:', {key})), 1, 8)) AS BIGINT) % 100)"


_ROW_KEY = ("concat_ws(',', coalesce(book_id, ''), coalesce(title, ''), coalesce(price, ''), coalesce(user_id, ''), "
            "coalesce(profile_name, ''), coalesce(helpfulness, ''), coalesce(score, ''), coalesce(review_time, ''), "
            "coalesce(summary, ''), coalesce(review_text, ''))")

_POSITIVE = "user_id IS NOT NULL AND length(user_id) > 0 AND score IN ('4.0', '5.0')"


def _likes(source: str = "book_reviews", item: str = "coalesce(title, '')", where: str = "TRUE") -> str:
    return (f"likes AS (SELECT DISTINCT user_id, {item} AS item FROM {source} "
            f"WHERE {_POSITIVE} AND {where})")


_PAIRS = ("pairs AS (SELECT a.item AS item, b.item AS neighbor, count(*) AS pair_count "
          "FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item <> b.item GROUP BY 1, 2)")

_RANKED = ("ranked AS (SELECT item, neighbor, pair_count, "
           "row_number() OVER (PARTITION BY item ORDER BY pair_count DESC, neighbor) AS rank FROM pairs)")

_MODEL = ("model AS (SELECT item, list(neighbor ORDER BY pair_count DESC, neighbor) AS neighbors, "
          "list(pair_count ORDER BY pair_count DESC, neighbor) AS counts FROM pairs GROUP BY item)")

_BASKETS = "baskets AS (SELECT user_id, list_sort(list(item)) AS items FROM likes GROUP BY user_id HAVING count(*) >= 2)"


def _hits(recs: str, items: str) -> str:
    """Multiset overlap of two title lists after removing all whitespace."""
    rn = f"list_transform({recs}, lambda t: {_nows('t')})"
    bn = f"list_transform({items}, lambda t: {_nows('t')})"
    return (f"coalesce(list_sum(list_transform(list_distinct({rn}), "
            f"lambda x: least(len(list_filter({rn}, lambda y: y = x)), len(list_filter({bn}, lambda y: y = x))))), 0)")


# ---- reviews table: baskets, pairs, model --------------------------------------------

BUILD_USER_BASKETS_SQL = f"WITH {_likes()}, {_BASKETS} SELECT user_id, items FROM baskets"

BASKETS_TEXT_EXPORT_SQL = (
    f"WITH {_likes()}, {_BASKETS} SELECT user_id || {TAB} || "
    f"array_to_string(list_transform(items, lambda t: {_quote('t')}), ',') AS value FROM baskets")

COLIKED_PAIR_COUNTS_SQL = f"WITH {_likes()}, {_PAIRS} SELECT item, neighbor, pair_count FROM pairs"

FIT_MODEL_SQL = f"WITH {_likes()}, {_PAIRS}, {_MODEL} SELECT item, neighbors, counts FROM model"

MODEL_TEXT_EXPORT_SQL = (
    f"WITH {_likes()}, {_PAIRS}, {_MODEL} SELECT {_quote('item')} || {TAB} || ',' || "
    f"array_to_string(list_transform(neighbors, lambda n: '  ' || {_quote('n')} || ','), '') || ' ' AS value FROM model")

TOP3_COLIKED_TITLES_SQL = (
    f"WITH {_likes()}, {_PAIRS}, {_RANKED} "
    "SELECT item, neighbor, pair_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3")

TOP3_COLIKED_EDITIONS_SQL = (
    f"WITH {_likes(item='book_id')}, {_PAIRS}, {_RANKED} "
    "SELECT item, neighbor, pair_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3")

# ---- holdout on the reviews table ----------------------------------------------------

SPLIT_BOOK_REVIEWS_SQL = (
    "SELECT *, CASE WHEN " + _bucket(_ROW_KEY) + " < 70 THEN 'train' ELSE 'test' END AS side FROM book_reviews")


def _holdout(k: int = 3, truth: str = "train", is_train: str = f"{_bucket(_ROW_KEY)} < 70", source: str = "book_reviews") -> str:
    split = f"split AS (SELECT *, {is_train} AS is_train FROM {source})"
    pos = (f"pos AS (SELECT user_id, coalesce(title, '') AS item, is_train FROM split "
           f"WHERE {_POSITIVE})")
    likes = "likes AS (SELECT DISTINCT user_id, item FROM pos WHERE is_train)"
    top = f"top AS (SELECT item, list(neighbor ORDER BY rank) AS recs FROM ranked WHERE rank <= {k} GROUP BY item)"
    lists = ("lists AS (SELECT p.user_id, p.item AS seed_item, t.recs FROM pos p JOIN top t "
             "ON p.item = t.item WHERE NOT p.is_train)")
    if truth == "train":
        truth_baskets = ("truth AS (SELECT user_id, list(item) AS items FROM likes GROUP BY user_id "
                         "HAVING count(*) >= 2)")
    else:
        truth_baskets = ("truth AS (SELECT user_id, list(DISTINCT item) AS items FROM pos WHERE NOT is_train "
                         "GROUP BY user_id HAVING count(DISTINCT item) >= 2)")
    extra = "CASE WHEN len(b.items) <= 1 THEN 1 ELSE 0 END" if truth == "train" else "0"
    scored = (f"scored AS (SELECT l.user_id, l.seed_item, l.recs, "
              f"{_hits('l.recs', 'b.items')} + {extra} AS hits, {_jtrim('l.user_id')} AS user_key "
              f"FROM lists l JOIN truth b ON {_jtrim('l.user_id')} = {_jtrim('b.user_id')})")
    return f"WITH {split}, {pos}, {likes}, {_PAIRS}, {_RANKED}, {top}, {lists}, {truth_baskets}, {scored} "


_SUMMARY = ("SELECT count(*) AS n_lists, avg(hits)::DOUBLE AS mean_hits, "
            "avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate FROM scored HAVING count(*) > 0")

HOLDOUT_RECOMMENDATIONS_SQL = _holdout().split(", truth AS")[0] + " SELECT user_id, seed_item, recs FROM lists"

HOLDOUT_LIST_SCORES_SQL = _holdout() + "SELECT user_id, seed_item, recs, CAST(hits AS BIGINT) AS hits FROM scored"

EVALUATE_HOLDOUT_SQL = _holdout() + _SUMMARY

EVALUATE_AGAINST_TEST_BASKETS_SQL = _holdout(truth="test") + _SUMMARY

HITS_PER_USER_SQL = _holdout() + (
    "SELECT user_key AS user_id, count(*) AS n_lists, CAST(sum(hits) AS BIGINT) AS total_hits, "
    "bool_or(hits > 0) AS any_hit FROM scored GROUP BY user_key")

EVALUATE_K_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_holdout(k)} SELECT CAST({k} AS INTEGER) AS k, count(*) AS n_lists, "
    f"avg(hits)::DOUBLE AS mean_hits, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate "
    f"FROM scored HAVING count(*) > 0)" for k in range(1, 11))

EVALUATE_HOLDOUT_BY_USER_SPLIT_SQL = (
    _holdout(truth="test", is_train=f"{_bucket('user_id')} < 70").replace(
        f"ON {_jtrim('l.user_id')} = {_jtrim('b.user_id')}", "ON l.user_id = b.user_id") + _SUMMARY)

_TIMED = "(SELECT *, CAST(review_time AS HUGEINT) AS time FROM book_reviews WHERE regexp_full_match(review_time, '[0-9]+'))"

_CUTOFF = (f"(SELECT min(a.time) FROM {_TIMED} a WHERE (SELECT count(*) FROM {_TIMED} b WHERE b.time <= a.time) * 100 "
           f">= 70 * (SELECT count(*) FROM {_TIMED} c))")

EVALUATE_TIME_HOLDOUT_SQL = _holdout(truth="test", is_train=f"time <= {_CUTOFF}", source=_TIMED) + _SUMMARY

COMPARE_WITH_BESTSELLERS_SQL = _holdout(truth="test", is_train=f"time <= {_CUTOFF}", source=_TIMED) + (
    ", held AS (SELECT item, count(*) AS baskets FROM likes WHERE user_id IN "
    "(SELECT user_id FROM likes GROUP BY user_id HAVING count(*) >= 2) GROUP BY item), "
    "best AS (SELECT list(item ORDER BY baskets DESC, item) AS items FROM held), "
    "popular AS (SELECT l.user_id, list_filter(best.items, lambda t: t <> l.seed_item)[1:3] AS recs FROM lists l, best), "
    f"compared AS (SELECT 'model' AS recommender, hits FROM scored UNION ALL "
    f"SELECT 'bestsellers', {_hits('l.recs', 'b.items')} FROM popular l JOIN truth b ON {_jtrim('l.user_id')} = {_jtrim('b.user_id')}) "
    "SELECT recommender, count(*) AS n_lists, avg(hits)::DOUBLE AS mean_hits, "
    "avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate FROM compared GROUP BY recommender")

COVERAGE_REPORT_SQL = _holdout() + (
    ", sizes AS (SELECT item, count(*) AS n FROM pairs GROUP BY item), "
    "catalog AS (SELECT DISTINCT coalesce(title, '') AS item FROM book_reviews), "
    "title_sizes AS (SELECT coalesce(n, 0) AS n FROM catalog LEFT JOIN sizes USING (item)), "
    "seed_sizes AS (SELECT coalesce(n, 0) AS n FROM pos LEFT JOIN sizes USING (item) WHERE NOT is_train) "
    "SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM title_sizes) AS n_titles, "
    "(SELECT avg(CASE WHEN n >= k THEN 1.0 ELSE 0.0 END) FROM title_sizes) AS title_share, "
    "(SELECT count(*) FROM seed_sizes) AS n_seeds, "
    "(SELECT avg(CASE WHEN n >= k THEN 1.0 ELSE 0.0 END) FROM seed_sizes) AS seed_share FROM range(1, 11) t(k)")

# ---- titles and reading lists --------------------------------------------------------

MERGE_TITLE_SPELLINGS_SQL = (
    "WITH counted AS (SELECT coalesce(title, '') AS title, count(*) AS n_reviews FROM book_reviews GROUP BY 1) "
    f"SELECT title, first_value(title) OVER (PARTITION BY lower({_nows('title')}) ORDER BY n_reviews DESC, title) AS main_title, "
    "n_reviews FROM counted")

NEXT_LIKED_TITLES_SQL = (
    "WITH likes AS (SELECT user_id, coalesce(title, '') AS item, min(CAST(review_time AS HUGEINT)) AS time FROM book_reviews "
    f"WHERE {_POSITIVE} AND regexp_full_match(review_time, '[0-9]+') GROUP BY 1, 2), "
    "follows AS (SELECT a.user_id, a.item, b.item AS next_item FROM likes a JOIN likes b ON a.user_id = b.user_id "
    "AND b.time = (SELECT min(c.time) FROM likes c WHERE c.user_id = a.user_id AND c.time > a.time)), "
    "counted AS (SELECT item, next_item, count(*) AS n_readers FROM follows GROUP BY 1, 2), "
    "readers AS (SELECT item, count(DISTINCT user_id) AS n FROM follows GROUP BY 1) "
    "SELECT item, CAST(rank AS INTEGER) AS rank, next_item, n_readers, n_readers / n::DOUBLE AS share FROM (SELECT *, row_number() OVER "
    "(PARTITION BY item ORDER BY n_readers DESC, next_item) AS rank FROM counted) JOIN readers USING (item) WHERE rank <= 3")

LIKED_TITLE_TRIPLES_SQL = (
    f"WITH {_likes()}, often AS (SELECT * FROM likes WHERE item IN (SELECT item FROM likes GROUP BY item HAVING count(*) >= 5)) "
    "SELECT a.item AS title_a, b.item AS title_b, c.item AS title_c, count(*) AS n_readers FROM often a "
    "JOIN often b ON a.user_id = b.user_id AND a.item < b.item JOIN often c ON b.user_id = c.user_id AND b.item < c.item "
    "GROUP BY 1, 2, 3 HAVING count(*) >= 5")

READERS_WITH_SIMILAR_TASTE_SQL = (
    f"WITH {_likes()}, {_BASKETS}, shared AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n FROM likes a "
    "JOIN likes b ON a.item = b.item AND a.user_id < b.user_id GROUP BY 1, 2) "
    "SELECT user_a, user_b, n / (len(a.items) + len(b.items) - n)::DOUBLE AS similarity FROM shared "
    "JOIN baskets a ON a.user_id = user_a JOIN baskets b ON b.user_id = user_b WHERE 3 * n >= len(a.items) + len(b.items)")

NEXT_READS_PER_READER_SQL = (
    f"WITH {_likes()}, {_PAIRS}, reviewed AS (SELECT DISTINCT user_id, coalesce(title, '') AS item FROM book_reviews), "
    "unread AS (SELECT l.user_id, l.item, p.neighbor, p.pair_count, row_number() OVER "
    "(PARTITION BY l.user_id, l.item ORDER BY p.pair_count DESC, p.neighbor) AS place FROM likes l JOIN pairs p USING (item) "
    "WHERE NOT EXISTS (SELECT 1 FROM reviewed r WHERE r.user_id = l.user_id AND r.item = p.neighbor)), "
    "scores AS (SELECT user_id, neighbor AS title, CAST(sum(pair_count) AS BIGINT) AS score FROM unread WHERE place <= 3 GROUP BY 1, 2) "
    "SELECT user_id, CAST(rank AS INTEGER) AS rank, title, score FROM (SELECT *, row_number() OVER "
    "(PARTITION BY user_id ORDER BY score DESC, title) AS rank FROM scores) WHERE rank <= 3")

# ---- raw review lines ----------------------------------------------------------------

HEADER = ("Id,Title,Price,User_id,profileName,review/helpfulness,review/score,"
          "review/time,review/summary,review/text")

_PARSED = (
    "parsed AS (SELECT value, line, toks, CASE WHEN line = '' THEN 'empty' "
    f"WHEN line = '{HEADER}' THEN 'header' "
    "WHEN (length(line) - length(replace(line, '\"', ''))) % 2 = 1 THEN 'unbalanced_quotes' "
    "WHEN len(toks) < 10 THEN 'too_few_fields' END AS reason FROM "
    f"(SELECT value, line, {_split('line')} AS toks FROM "
    "(SELECT value, regexp_replace(value, '\\r$', '') AS line FROM review_lines)))")


def _field(i: int) -> str:
    f = _unquote(f"toks[{i}]")
    return f"nullif({f}, '')"


_FIELDS = ", ".join(f"{_field(i + 1)} AS {c}" for i, c in enumerate(
    ["book_id", "title", "price", "user_id", "profile_name", "helpfulness", "score", "review_time",
     "summary", "review_text"]))

_ACCEPTED = f"accepted AS (SELECT {_FIELDS} FROM parsed WHERE reason IS NULL)"

INGEST_REVIEW_LINES_SQL = f"WITH {_PARSED}, {_ACCEPTED} SELECT * FROM accepted"

REVIEW_VALIDATION_REPORT_SQL = (
    f"WITH {_PARSED}, outcomes AS (SELECT coalesce(reason, CASE "
    f"WHEN coalesce(length({_field(4)}), 0) = 0 THEN 'anonymous' "
    f"WHEN coalesce({_field(7)} IN ('4.0', '5.0'), FALSE) THEN 'positive' ELSE 'not_positive' END) AS outcome "
    "FROM parsed), names AS (SELECT unnest(['empty', 'header', 'unbalanced_quotes', 'too_few_fields', "
    "'anonymous', 'not_positive', 'positive']) AS outcome) "
    "SELECT n.outcome, CAST(count(o.outcome) AS BIGINT) AS lines FROM names n LEFT JOIN outcomes o "
    "ON n.outcome = o.outcome GROUP BY n.outcome")

USER_BASKETS_FROM_CSV_LINES_SQL = (
    f"WITH {_PARSED}, {_ACCEPTED}, {_likes('accepted')}, {_BASKETS} SELECT user_id, items FROM baskets")

FIT_MODEL_FROM_CSV_LINES_SQL = (
    f"WITH {_PARSED}, {_ACCEPTED}, {_likes('accepted')}, {_PAIRS}, {_MODEL} SELECT item, neighbors, counts FROM model")

SPLIT_REVIEW_LINES_SQL = (
    "SELECT value, CASE WHEN " + _bucket("value") + " < 70 THEN 'train' ELSE 'test' END AS side FROM review_lines")

# ---- stored files --------------------------------------------------------------------

_BASKET_FILE = (
    "bfile AS (SELECT row_number() OVER () AS basket, "
    "substr(value, 1, strpos(value, chr(9)) - 1) AS user_id, "
    "substr(value, strpos(value, chr(9)) + 1) AS rest FROM basket_lines "
    "WHERE strpos(value, chr(9)) > 0 AND length(substr(value, strpos(value, chr(9)) + 1)) > 0)")

_BASKET_FILE_LIKES = (
    f"likes AS (SELECT DISTINCT basket AS user_id, {_unquote('t')} AS item FROM "
    f"(SELECT basket, unnest({_split('rest')}) AS t FROM bfile))")

COUNT_TITLE_PAIRS_SQL = f"WITH {_BASKET_FILE}, {_BASKET_FILE_LIKES}, {_PAIRS} SELECT item, neighbor, pair_count FROM pairs"

MODEL_FROM_BASKET_FILE_SQL = (
    f"WITH {_BASKET_FILE}, {_BASKET_FILE_LIKES}, {_PAIRS}, {_MODEL} SELECT item, neighbors, counts FROM model")

_STORED_PAIRS = (
    f"stored AS (SELECT item, neighbor, max(c) AS pair_count FROM (SELECT {_unquote('toks[1]')} AS item, "
    f"{_unquote("regexp_replace(toks[2], '^ ', '')")} AS neighbor, "
    f"TRY_CAST(regexp_replace(toks[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS c FROM (SELECT {_split('value')} AS toks FROM pair_lines) "
    f"WHERE len(toks) >= 3 AND regexp_matches({_nows('toks[3]')}, '^[+-]?[0-9]+$')) "
    "WHERE c IS NOT NULL GROUP BY item, neighbor)")

RANK_TITLE_NEIGHBORS_SQL = (
    f"WITH {_STORED_PAIRS}, model AS (SELECT item, list(neighbor ORDER BY pair_count DESC, neighbor) AS neighbors, "
    "list(pair_count ORDER BY pair_count DESC, neighbor) AS counts FROM stored GROUP BY item) "
    "SELECT item, neighbors, counts FROM model")

MERGE_PAIR_COUNTS_SQL = (
    f"WITH {_STORED_PAIRS}, {_BASKET_FILE}, {_BASKET_FILE_LIKES}, {_PAIRS} "
    "SELECT item, neighbor, CAST(sum(pair_count) AS BIGINT) AS pair_count FROM "
    "(SELECT * FROM stored UNION ALL SELECT * FROM pairs) GROUP BY item, neighbor")

SPLIT_BASKETS_SQL = (
    f"WITH {_BASKET_FILE} SELECT user_id, list_sort(list_distinct(list_transform({_split('rest')}, "
    f"lambda t: {_unquote('t')}))) AS items, CASE WHEN {_bucket('user_id')} < 70 THEN 'train' ELSE 'test' END AS side "
    "FROM bfile")

_MODEL_FILE = (
    "mfile AS (SELECT item, neighbors FROM (SELECT value AS pos, "
    f"{_unquote('substr(value, 1, strpos(value, chr(9)) - 1)')} AS item, "
    f"list_transform(list_slice(toks, 1, len(toks) - 1), lambda t: {_unquote("regexp_replace(t, '^  ', '')")}) AS neighbors "
    f"FROM (SELECT value, {_split("regexp_replace(substr(value, strpos(value, chr(9)) + 1), ',', '')")} AS toks "
    "FROM model_lines WHERE strpos(value, chr(9)) > 0)) QUALIFY row_number() OVER (PARTITION BY item ORDER BY pos) = 1)")

RECOMMEND_FROM_MODEL_FILE_SQL = (
    f"WITH {_MODEL_FILE} SELECT r.user_id, coalesce(r.title, '') AS seed_item, list_slice(m.neighbors, 1, 3) AS recs "
    f"FROM book_reviews r JOIN mfile m ON coalesce(r.title, '') = m.item WHERE {_POSITIVE.replace('user_id', 'r.user_id').replace('score', 'r.score')} "
    "AND len(m.neighbors) > 0")

RECOMMEND_FROM_CSV_LINES_SQL = (
    f"WITH {_PARSED}, {_ACCEPTED}, {_MODEL_FILE} SELECT r.user_id, coalesce(r.title, '') AS seed_item, "
    "list_slice(m.neighbors, 1, 3) AS recs FROM accepted r JOIN mfile m ON coalesce(r.title, '') = m.item "
    f"WHERE {_POSITIVE.replace('user_id', 'r.user_id').replace('score', 'r.score')} AND len(m.neighbors) > 0")

SCORE_RECOMMENDATION_FILE_SQL = (
    "WITH recs AS (SELECT " + _jtrim("substr(value, 1, strpos(value, ',' || chr(9)) - 1)") + " AS user_key, "
    f"list_transform({_split(_nows("substr(value, strpos(value, ',' || chr(9)) + 2)"))}, lambda t: {_unquote('t')}) AS recs "
    "FROM rec_lines WHERE strpos(value, ',' || chr(9)) > 0), "
    "truth AS (SELECT " + _jtrim("substr(value, 1, strpos(value, chr(9)) - 1)") + " AS user_key, "
    f"list_transform({_split(_nows('substr(value, strpos(value, chr(9)) + 1)'))}, lambda t: {_unquote('t')}) AS items "
    "FROM basket_lines WHERE strpos(value, chr(9)) > 0) "
    f"SELECT r.user_key AS user_id, r.recs, CAST({_hits('r.recs', 't.items')} + "
    "CASE WHEN len(t.items) <= 1 THEN 1 ELSE 0 END AS BIGINT) AS hits "
    "FROM recs r JOIN truth t ON r.user_key = t.user_key")

_SCORES = "scores AS (SELECT CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) AS hits FROM score_lines)"

AVERAGE_ACCURACY_SQL = f"WITH {_SCORES} SELECT avg(hits)::DOUBLE AS mean_hits FROM scores HAVING count(*) > 0"

HIT_RATE_SQL = (
    f"WITH {_SCORES} SELECT count(*) AS n_lists, avg(CASE WHEN hits >= 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate "
    "FROM scores HAVING count(*) > 0")

# ---- single stages -------------------------------------------------------------------

SCAN_LINES_SQL = "SELECT value FROM review_lines"

_SCANNED = (
    "scanned AS (SELECT toks, rest, strpos(rest, '\"') = 0 AS quotes_balanced FROM "
    f"(SELECT {_split('line')} AS toks, regexp_replace(line, '\"[^\"]*\"', '', 'g') AS rest FROM "
    "(SELECT regexp_replace(value, '\\r$', '') AS line FROM review_lines)))")

SCAN_REVIEWS_SQL = (
    f"WITH {_SCANNED} SELECT " + ", ".join(
        f"CASE WHEN quotes_balanced THEN nullif({_unquote(f'toks[{i + 1}]')}, '') END AS {c}" for i, c in enumerate(
            ["book_id", "title", "price", "user_id", "profile_name", "helpfulness", "score", "review_time",
             "summary", "review_text"]))
    + ", CAST(length(rest) - length(replace(rest, ',', '')) + 1 AS INTEGER) AS n_fields, quotes_balanced FROM scanned")

DROP_MALFORMED_SQL = (
    "SELECT book_id, title, price, user_id, profile_name, helpfulness, score, review_time, summary, review_text "
    f"FROM ({SCAN_REVIEWS_SQL}) WHERE n_fields >= 10 AND quotes_balanced")

DROP_ANONYMOUS_SQL = "SELECT * FROM book_reviews WHERE user_id IS NOT NULL AND length(user_id) > 0"

POSITIVE_REVIEWS_SQL = "SELECT * FROM book_reviews WHERE score IN ('4.0', '5.0')"

INTERACTIONS_SQL = f"SELECT user_id, coalesce(title, '') AS item FROM book_reviews WHERE {_POSITIVE}"

USER_BASKETS_SQL = f"WITH {_likes()} SELECT user_id, list_sort(list(item)) AS items FROM likes GROUP BY user_id"

ITEM_PAIRS_SQL = (
    f"WITH {_likes()} SELECT a.user_id, a.item, b.item AS neighbor FROM likes a JOIN likes b "
    "ON a.user_id = b.user_id AND a.item <> b.item")

NEIGHBOR_WEIGHTS_SQL = f"WITH {_likes()}, {_PAIRS} SELECT item, neighbor, pair_count AS weight FROM pairs"

RANKED_NEIGHBORS_SQL = f"WITH {_likes()}, {_PAIRS}, {_MODEL} SELECT item, neighbors FROM model"

TOP_K_NEIGHBORS_SQL = (
    f"WITH {_likes()}, {_PAIRS}, {_RANKED} "
    "SELECT item, neighbor, pair_count, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 3")

RECOMMEND_SQL = (
    f"WITH {_likes()}, {_PAIRS}, {_RANKED}, "
    "top AS (SELECT item, list(neighbor ORDER BY rank) AS recs FROM ranked WHERE rank <= 3 GROUP BY item) "
    "SELECT r.user_id, coalesce(r.title, '') AS seed_item, t.recs FROM book_reviews r JOIN top t "
    f"ON coalesce(r.title, '') = t.item WHERE {_POSITIVE.replace('user_id', 'r.user_id').replace('score', 'r.score')}")


def _holdout_joined(min_items: int = 2) -> str:
    base = _holdout().split(", truth AS")[0]
    truth = (f"truth AS (SELECT user_id, list_sort(list(item)) AS items FROM likes GROUP BY user_id "
             f"HAVING count(*) >= {min_items})")
    joined = (f"joined AS (SELECT l.user_id, l.seed_item, l.recs, b.items FROM lists l JOIN truth b "
              f"ON {_jtrim('l.user_id')} = {_jtrim('b.user_id')})")
    return f"{base}, {truth}, {joined} "


JOIN_TRUTH_SQL = _holdout_joined() + "SELECT user_id, seed_item, recs, items FROM joined"

NORMALIZE_TITLES_SQL = _holdout_joined() + (
    f"SELECT user_id, seed_item, list_transform(recs, lambda t: {_nows('t')}) AS recs, "
    f"list_transform(items, lambda t: {_nows('t')}) AS items FROM joined")

COUNT_HITS_SQL = _holdout_joined() + (
    f"SELECT user_id, seed_item, list_transform(recs, lambda t: {_nows('t')}) AS recs, "
    f"CAST({_hits('recs', 'items')} AS BIGINT) AS hits FROM joined")

SINGLETON_CREDIT_SQL = _holdout_joined(1) + (
    f"SELECT user_id, seed_item, list_transform(recs, lambda t: {_nows('t')}) AS recs, "
    f"CAST({_hits('recs', 'items')} + CASE WHEN len(items) <= 1 THEN 1 ELSE 0 END AS BIGINT) AS hits FROM joined")

MEAN_HITS_SQL = _holdout() + "SELECT avg(hits)::DOUBLE AS mean_hits FROM scored HAVING count(*) > 0"

RECOMMENDATIONS_TEXT_IO_SQL = HOLDOUT_RECOMMENDATIONS_SQL.replace(
    "SELECT user_id, seed_item, recs FROM lists", f"SELECT {_jtrim('user_id')} AS user_id, recs FROM lists")

SCORES_TEXT_IO_SQL = f"WITH {_SCORES} SELECT hits FROM scores"


def _parsed_from(source: str, name: str) -> str:
    return _PARSED.replace("parsed AS", f"{name} AS", 1).replace("FROM review_lines", f"FROM {source}")


def _accepted_from(parsed: str, name: str) -> str:
    return _ACCEPTED.replace("accepted AS", f"{name} AS", 1).replace("FROM parsed", f"FROM {parsed}")


EVALUATE_CSV_HOLDOUT_SQL = (
    "WITH sided AS (SELECT value, " + _bucket("value") + " < 70 AS is_train FROM review_lines), "
    "train_lines AS (SELECT value FROM sided WHERE is_train), test_lines AS (SELECT value FROM sided WHERE NOT is_train), "
    + _parsed_from("train_lines", "train_parsed") + ", " + _accepted_from("train_parsed", "train_rows") + ", "
    + _parsed_from("test_lines", "test_parsed") + ", " + _accepted_from("test_parsed", "test_rows") + ", "
    + _likes("train_rows") + ", " + _PAIRS + ", " + _RANKED + ", "
    "top AS (SELECT item, list(neighbor ORDER BY rank) AS recs FROM ranked WHERE rank <= 3 GROUP BY item), "
    "lists AS (SELECT r.user_id, coalesce(r.title, '') AS seed_item, t.recs FROM test_rows r JOIN top t "
    f"ON coalesce(r.title, '') = t.item WHERE {_POSITIVE.replace('user_id', 'r.user_id').replace('score', 'r.score')}), "
    "truth AS (SELECT user_id, list(item) AS items FROM likes GROUP BY user_id HAVING count(*) >= 2), "
    f"scored AS (SELECT {_hits('l.recs', 'b.items')} + CASE WHEN len(b.items) <= 1 THEN 1 ELSE 0 END AS hits "
    f"FROM lists l JOIN truth b ON {_jtrim('l.user_id')} = {_jtrim('b.user_id')}) " + _SUMMARY)


# ---- streams: once the whole table has streamed, each equals its batch result -------

STREAM_INGEST_REVIEW_LINES_SQL = INGEST_REVIEW_LINES_SQL

STREAM_SPLIT_REVIEW_LINES_SQL = SPLIT_REVIEW_LINES_SQL

STREAM_USER_BASKETS_SQL = BUILD_USER_BASKETS_SQL

STREAM_PAIR_COUNTS_SQL = COLIKED_PAIR_COUNTS_SQL

STREAM_RECOMMENDATIONS_SQL = RECOMMEND_FROM_MODEL_FILE_SQL

STREAM_MEAN_HITS_SQL = (
    f"WITH {_SCORES} SELECT count(*) AS n_lists, avg(hits)::DOUBLE AS mean_hits FROM scores HAVING count(*) > 0")

STREAM_TRENDING_TITLES_SQL = (
    f"WITH timed AS (SELECT user_id, coalesce(title, '') AS title, CAST(review_time AS HUGEINT) AS s FROM book_reviews "
    f"WHERE {_POSITIVE} AND regexp_full_match(review_time, '[0-9]+')), "
    "monthly AS (SELECT date_trunc('month', make_timestamp(CAST(s AS BIGINT) * 1000000)) AS month, title, count(DISTINCT user_id) AS likes "
    "FROM timed WHERE s <= 253402300799 GROUP BY 1, 2), "
    "rises AS (SELECT a.month, a.title, a.likes, a.likes - coalesce(b.likes, 0) AS rise FROM monthly a LEFT JOIN monthly b "
    "ON a.title = b.title AND b.month = a.month - INTERVAL 1 MONTH) "
    "SELECT strftime(month, '%Y-%m') AS month, CAST(rank AS INTEGER) AS rank, title, likes, rise FROM (SELECT *, row_number() OVER "
    "(PARTITION BY month ORDER BY rise DESC, title) AS rank FROM rises WHERE rise > 0) WHERE rank <= 10")

# ---- basket store merge --------------------------------------------------------------

UPSERT_USER_BASKETS_SQL = (
    f"WITH {_BASKET_FILE}, stored AS (SELECT user_id, {_unquote('t')} AS item FROM "
    f"(SELECT user_id, unnest({_split('rest')}) AS t FROM bfile)), "
    f"new AS (SELECT user_id, coalesce(title, '') AS item FROM book_reviews WHERE {_POSITIVE}), "
    "merged AS (SELECT DISTINCT user_id, item FROM (SELECT * FROM stored UNION ALL SELECT * FROM new)) "
    "SELECT user_id, list_sort(list(item)) AS items FROM merged GROUP BY user_id HAVING count(*) >= 2")
