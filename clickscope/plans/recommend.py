"""Recommendation jobs: genre sets, min-hash LSH, neighbours and title lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import recommend as R
from clickscope.operators import similarity as M
from clickscope.operators import taste
from clickscope.operators.clean import explode_genres as explode_click_genres
from clickscope.plans import inputs
from clickscope.plans.clean_sql import CLEAN_CLICKS_CTE
from clickscope.runtime import join_path, new_run_dir, written


# Recommendations made from the clicks before this time are measured by the later ones.
BACKTEST_CUTOFF = "2023-01-01 00:00:00"


@dataclass(frozen=True)
class GenreSketch:
    """Genre sets of all accounts and their LSH index, built once per job."""

    clicks: DataFrame
    vocab: DataFrame
    vocab_size: int
    matrix: DataFrame
    signatures: DataFrame
    buckets: DataFrame


def _genre_sets(clicks: DataFrame, vocab: DataFrame) -> DataFrame:
    """The per-account genre sets, kept for the job: several steps measure and join them.

    One row per account with a set bounded by the vocabulary, far smaller
    than the clicks it summarises.
    """
    return written(M.user_genre_matrix(clicks, vocab), "genre_sets")


def build_genre_sketch(clicks: DataFrame, n_bands: int = 6, compat: bool = False) -> GenreSketch:
    vocab = written(M.genre_vocabulary(clicks), "genre_vocabulary")
    vocab_size = vocab.count()
    matrix = _genre_sets(clicks, vocab)
    sigs = M.minhash_signatures(matrix, vocab_size, compat=compat)
    buckets = M.lsh_buckets(sigs, n_bands)
    return GenreSketch(clicks, vocab, vocab_size, matrix, sigs, buckets)


def recommend_by_taste(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` unseen titles for every account, by a liking learned from the clicks of all accounts."""
    return taste.recommend_by_taste(inputs.clean_view_log(spark, data_dir), n)


def taste_backtest(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """How many titles recommended by taste are clicked later, beside the most clicked titles."""
    return taste.taste_backtest(inputs.clean_view_log(spark, data_dir), BACKTEST_CUTOFF, n)


def top_titles_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_titles_per_user(inputs.clean_view_log(spark, data_dir), k)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.genre_vocabulary(inputs.click_genres(spark, data_dir))


def user_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = inputs.click_genres(spark, data_dir)
    return M.user_genre_matrix(clicks, M.genre_vocabulary(clicks))


def user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.user_genres(inputs.clean_view_log(spark, data_dir))


def minhash_signatures(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    return build_genre_sketch(inputs.click_genres(spark, data_dir), compat=compat).signatures


def lsh_buckets(spark: SparkSession, data_dir: str, n_bands: int = 6) -> DataFrame:
    return build_genre_sketch(inputs.click_genres(spark, data_dir), n_bands).buckets


def _neighbors_of(clicks: DataFrame, targets: DataFrame) -> tuple[GenreSketch, DataFrame]:
    sk = build_genre_sketch(clicks)
    return sk, M.similar_users(M.lsh_candidates(sk.buckets, targets), sk.matrix)


def _lsh_neighbors(spark: SparkSession, data_dir: str) -> tuple[GenreSketch, DataFrame]:
    return _neighbors_of(inputs.clean_view_log(spark, data_dir), inputs.target_users(spark, data_dir))


def lsh_candidates(spark: SparkSession, data_dir: str, n: int = 10, compat: bool = False) -> DataFrame:
    sk = build_genre_sketch(inputs.click_genres(spark, data_dir), compat=compat)
    return M.lsh_candidates(sk.buckets, inputs.target_users(spark, data_dir), n, compat)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neighbors_of(inputs.click_genres(spark, data_dir), inputs.target_users(spark, data_dir))[1]


def nearest_genre_neighbors(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    clicks = inputs.click_genres(spark, data_dir)
    matrix = _genre_sets(clicks, M.genre_vocabulary(clicks))
    return M.nearest_genre_neighbors(matrix, inputs.target_users(spark, data_dir), k)


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    sk, lsh = _lsh_neighbors(spark, data_dir)
    exact = M.nearest_genre_neighbors(sk.matrix, inputs.target_users(spark, data_dir))
    return M.neighbor_recall(lsh, exact)


def user_watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_watched_titles(inputs.clean_view_log(spark, data_dir), inputs.target_users(spark, data_dir))


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded = explode_click_genres(inputs.clean_view_log(spark, data_dir))
    return R.user_genre_counts(exploded, inputs.target_users(spark, data_dir))


def common_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    sk, nb = _lsh_neighbors(spark, data_dir)
    return R.common_titles(nb, R.top_titles_per_user(sk.clicks))


def recommend_titles(spark: SparkSession, data_dir: str, n: int = 5, exclude_seen: bool = False) -> DataFrame:
    sk, nb = _lsh_neighbors(spark, data_dir)
    seen = R.watched_titles(sk.clicks) if exclude_seen else None
    return R.recommend_titles(nb, R.top_titles_per_user(sk.clicks), n, seen)


def recommend_titles_exact(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    clicks = inputs.clean_view_log(spark, data_dir)
    matrix = _genre_sets(clicks, M.genre_vocabulary(clicks))
    nb = M.nearest_genre_neighbors(matrix, inputs.target_users(spark, data_dir))
    return R.recommend_titles(nb, R.top_titles_per_user(clicks), n)


def _explained(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean clicks, written once as every step reads them, and each account's recommendations with genres."""
    clicks = written(inputs.clean_view_log(spark, data_dir), "clicks")
    _, nb = _neighbors_of(clicks, inputs.target_users(spark, data_dir))
    return clicks, R.explain_recommendations(R.recommend_titles(nb, R.top_titles_per_user(clicks)), clicks)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _explained(spark, data_dir)[1]


def recommend_for_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch recommendation job for every request in rec_targets.

    Writes ``recommendations`` (request_id, user_id, rank, title, genres) and
    ``unmatched_requests`` (requests whose account has no clicks as stored)
    under ``out_dir`` and returns the recommendations as written.
    """
    out_dir = out_dir or new_run_dir(spark, "recommend_for_targets")
    requests = inputs.rec_targets(spark, data_dir)
    clicks, explained = _explained(spark, data_dir)
    table = requests.join(explained.hint("merge"), "user_id").select("request_id", "user_id", "rank", "title", "genres")
    path = join_path(out_dir, "recommendations")
    table.write.mode("error").parquet(path)
    known = clicks.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    requests.join(known, "user_id", "left_anti").write.mode("error").parquet(
        join_path(out_dir, "unmatched_requests")
    )
    return spark.read.parquet(path)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF, n: int = 5, out_dir: str | None = None
) -> DataFrame:
    """How well titles recommended from the clicks before ``cutoff`` foresee the clicks from then on.

    Accounts with clicks on both sides take part.  Writes ``recommendations``
    and ``hit_share`` (one row: the share of recommended titles that were
    watched) under ``out_dir``; returns the counts per account.
    """
    out_dir = out_dir or new_run_dir(spark, "recommendation_backtest")
    clicks = inputs.clean_view_log(spark, data_dir).where("user_id IS NOT NULL AND datetime IS NOT NULL")
    before = F.col("datetime") < F.lit(cutoff).cast("timestamp_ntz")
    history, future = written(clicks.where(before), "history"), written(clicks.where(~before), "future")
    returned = future.select("user_id").hint("merge")
    targets = written(history.select("user_id").distinct().join(returned, "user_id", "left_semi"), "targets")

    sk, nb = _neighbors_of(history, targets)
    seen = R.watched_titles(history)
    path = join_path(out_dir, "recommendations")
    R.recommend_titles(nb, R.top_titles_per_user(sk.clicks), n, seen).write.mode("error").parquet(path)
    counts = written(R.hit_counts(spark.read.parquet(path), seen, R.watched_titles(future), targets), "hit_counts")
    share = F.try_divide(F.sum("hits"), F.sum("recommended"))
    counts.agg(share.alias("hit_share")).write.mode("error").parquet(join_path(out_dir, "hit_share"))
    return counts


def title_cooccurrence(spark: SparkSession, data_dir: str, min_accounts: int = 10) -> DataFrame:
    """Pairs of titles watched by at least ``min_accounts`` of the same accounts."""
    return R.title_pairs(R.watched_titles(inputs.clean_view_log(spark, data_dir)), min_accounts)


# Reference SQL (DuckDB).  The CTEs restate each step by brute force: the
# bucket self-join and the exact neighbour search compare every pair.

_VOCAB_CTE = """
, vocab AS (
  SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS genre_idx
  FROM (SELECT DISTINCT unnest(genres) AS genre FROM clean) WHERE genre IS NOT NULL)
"""

_MATRIX_CTE = """
, matrix AS (
  SELECT user_id, CAST(list_sort(list(DISTINCT genre_idx)) AS INTEGER[]) AS genre_idx
  FROM (SELECT user_id, unnest(genres) AS genre FROM clean
        WHERE user_id IS NOT NULL AND genres IS NOT NULL) JOIN vocab USING (genre)
  GROUP BY user_id)
"""

_SIGNATURE_CTE = """
, vsize AS (SELECT count(*) AS g FROM vocab)
, prime AS (
  SELECT min(p) AS p FROM range(2, 10000) AS t(p), vsize
  WHERE p >= g AND NOT EXISTS (SELECT 1 FROM range(2, p) AS d(d) WHERE p % d = 0))
, sig_parts AS (
  SELECT user_id, j, min(((j + 1) * i + (7 * j + 3) % 101) % p) AS v
  FROM (SELECT user_id, unnest(genre_idx) AS i FROM matrix), range(15) AS r(j), prime
  GROUP BY user_id, j)
, sigs AS (SELECT user_id, CAST(list(v ORDER BY j) AS BIGINT[]) AS signature FROM sig_parts GROUP BY user_id)
, buckets AS (
  SELECT user_id, CAST(b AS INTEGER) AS band, signature[b * 2 + 1 : b * 2 + 2] AS bucket
  FROM sigs, range(6) AS r(b))
"""

_LSH_CTE = """
, tb AS (SELECT * FROM buckets WHERE user_id IN (SELECT user_id FROM rec_targets))
, coll AS (
  SELECT t.user_id, o.user_id AS candidate_id, count(*) AS collisions
  FROM tb t JOIN buckets o ON t.band = o.band AND t.bucket = o.bucket AND t.user_id <> o.user_id
  GROUP BY ALL)
, cand AS (
  SELECT user_id, candidate_id, collisions,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY collisions DESC, candidate_id) AS INTEGER) AS rank
  FROM coll QUALIFY rank <= 10)
, simu AS (
  SELECT c.user_id, c.candidate_id AS neighbor_id,
         len(list_intersect(a.genre_idx, b.genre_idx)) / len(list_distinct(list_concat(a.genre_idx, b.genre_idx))) AS similarity
  FROM cand c JOIN matrix a ON a.user_id = c.user_id JOIN matrix b ON b.user_id = c.candidate_id)
, simnb AS (
  SELECT user_id, neighbor_id, similarity,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
  FROM simu QUALIFY rank <= 2)
"""

_EXACT_CTE = """
, tsets AS (SELECT * FROM matrix WHERE user_id IN (SELECT user_id FROM rec_targets))
, allsim AS (
  SELECT t.user_id, o.user_id AS neighbor_id,
         len(list_intersect(t.genre_idx, o.genre_idx)) / len(list_distinct(list_concat(t.genre_idx, o.genre_idx))) AS similarity
  FROM tsets t JOIN matrix o ON t.user_id <> o.user_id)
, exact AS (
  SELECT user_id, neighbor_id, similarity,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
  FROM allsim QUALIFY rank <= 2)
"""

_TOP_TITLES_CTE = """
, top_titles AS (
  SELECT user_id, title, click_count, genres,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY click_count DESC, title) AS INTEGER) AS rank
  FROM (SELECT user_id, title, count(*) AS click_count, min(array_to_string(genres, ', ')) AS genres
        FROM clean WHERE user_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
  QUALIFY rank <= 10)
"""


def _recs_cte(nb: str, wanted: str = "TRUE") -> str:
    return f"""
, nt AS (
  SELECT n.user_id, n.rank AS n_rank, t.title, t.click_count
  FROM {nb} n JOIN top_titles t ON t.user_id = n.neighbor_id WHERE n.rank <= 2 AND {wanted})
, pt AS (
  SELECT user_id, title, CASE WHEN count(*) >= 2 THEN 0 ELSE min(n_rank) END AS tier, sum(click_count) AS score
  FROM nt GROUP BY ALL)
, recs AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY tier, score DESC, title) AS INTEGER) AS rank,
         title, CAST(tier AS INTEGER) AS tier, CAST(score AS BIGINT) AS score
  FROM pt QUALIFY rank <= 5)
"""


_FIRST_GENRES_CTE = """
, firstg AS (
  SELECT title, arg_min({'g': array_to_string(genres, ', ')}, click_id).g AS genres
  FROM clean WHERE title IN (SELECT title FROM recs) GROUP BY title)
"""

_BASE = "WITH" + CLEAN_CLICKS_CTE + _VOCAB_CTE + _MATRIX_CTE

TOP_TITLES_PER_USER_SQL = "WITH" + CLEAN_CLICKS_CTE + _TOP_TITLES_CTE + "SELECT * FROM top_titles"
GENRE_VOCABULARY_SQL = _BASE + "SELECT * FROM vocab"
USER_GENRE_MATRIX_SQL = _BASE + "SELECT * FROM matrix"
MINHASH_SIGNATURES_SQL = _BASE + _SIGNATURE_CTE + "SELECT * FROM sigs"
LSH_BUCKETS_SQL = _BASE + _SIGNATURE_CTE + "SELECT * FROM buckets"
LSH_CANDIDATES_SQL = _BASE + _SIGNATURE_CTE + _LSH_CTE + "SELECT * FROM cand"
SIMILAR_USERS_SQL = _BASE + _SIGNATURE_CTE + _LSH_CTE + "SELECT * FROM simnb"
NEAREST_GENRE_NEIGHBORS_SQL = _BASE + _EXACT_CTE + "SELECT * FROM exact"
LSH_RECALL_SQL = (
    _BASE
    + _SIGNATURE_CTE
    + _LSH_CTE
    + _EXACT_CTE
    + """
SELECT e.user_id, max(e.similarity) AS exact_best,
       (SELECT max(s.similarity) FROM simnb s WHERE s.user_id = e.user_id) AS lsh_best,
       count(s2.neighbor_id) AS found,
       count(s2.neighbor_id) / count(*) AS recall
FROM exact e LEFT JOIN simnb s2 ON s2.user_id = e.user_id AND s2.neighbor_id = e.neighbor_id
GROUP BY e.user_id
"""
)
USER_WATCHED_TITLES_SQL = (
    "WITH"
    + CLEAN_CLICKS_CTE
    + """
SELECT DISTINCT user_id, title FROM clean
WHERE title IS NOT NULL AND user_id IN (SELECT user_id FROM rec_targets)
"""
)
USER_GENRE_COUNTS_SQL = (
    "WITH"
    + CLEAN_CLICKS_CTE
    + """
SELECT user_id, genre, clicks,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, genre) AS INTEGER) AS rank
FROM (SELECT user_id, genre, count(*) AS clicks
      FROM (SELECT user_id, unnest(genres) AS genre FROM clean
            WHERE user_id IN (SELECT user_id FROM rec_targets))
      GROUP BY ALL)
"""
)
USER_GENRES_SQL = (
    "WITH"
    + CLEAN_CLICKS_CTE
    + """
SELECT user_id, list_sort(list(genre)) AS genres
FROM (SELECT user_id, unnest(genres) AS genre FROM clean WHERE user_id IS NOT NULL AND genres IS NOT NULL)
GROUP BY user_id
"""
)
COMMON_TITLES_SQL = (
    _BASE
    + _SIGNATURE_CTE
    + _LSH_CTE
    + _TOP_TITLES_CTE
    + """
, two AS (SELECT user_id FROM simnb GROUP BY user_id HAVING count(*) = 2)
, both_t AS (
  SELECT n.user_id, t.title, sum(t.click_count) AS total_clicks, count(*) AS c
  FROM simnb n JOIN top_titles t ON t.user_id = n.neighbor_id
  WHERE n.user_id IN (SELECT user_id FROM two) GROUP BY ALL HAVING count(*) = 2)
SELECT user_id, title, CAST(total_clicks AS BIGINT) AS total_clicks,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_clicks DESC, title) AS INTEGER) AS rank
FROM both_t
"""
)
RECOMMEND_TITLES_SQL = _BASE + _SIGNATURE_CTE + _LSH_CTE + _TOP_TITLES_CTE + _recs_cte("simnb") + "SELECT * FROM recs"
RECOMMEND_TITLES_EXACT_SQL = _BASE + _EXACT_CTE + _TOP_TITLES_CTE + _recs_cte("exact") + "SELECT * FROM recs"
EXPLAIN_RECOMMENDATIONS_SQL = (
    _BASE
    + _SIGNATURE_CTE
    + _LSH_CTE
    + _TOP_TITLES_CTE
    + _recs_cte("simnb")
    + _FIRST_GENRES_CTE
    + "SELECT r.user_id, r.rank, r.title, f.genres FROM recs r LEFT JOIN firstg f USING (title)"
)
RECOMMEND_FOR_TARGETS_SQL = (
    _BASE
    + _SIGNATURE_CTE
    + _LSH_CTE
    + _TOP_TITLES_CTE
    + _recs_cte("simnb")
    + _FIRST_GENRES_CTE
    + """
SELECT q.request_id, q.user_id, r.rank, r.title, f.genres
FROM rec_targets q JOIN recs r USING (user_id) LEFT JOIN firstg f USING (title)
"""
)
RECOMMENDATION_BACKTEST_SQL = (
    f"""
WITH every_click AS (WITH {CLEAN_CLICKS_CTE} SELECT * FROM clean WHERE datetime IS NOT NULL)
, clean AS (SELECT * FROM every_click WHERE datetime < TIMESTAMP '{BACKTEST_CUTOFF}')
, later AS (SELECT DISTINCT user_id, title FROM every_click WHERE datetime >= TIMESTAMP '{BACKTEST_CUTOFF}')
, rec_targets AS (SELECT DISTINCT user_id FROM clean WHERE user_id IN (SELECT user_id FROM later))
"""
    + _VOCAB_CTE
    + _MATRIX_CTE
    + _SIGNATURE_CTE
    + _LSH_CTE
    + _TOP_TITLES_CTE
    + _recs_cte("simnb", "NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = n.user_id AND c.title = t.title)")
    + """
, fresh AS (
  SELECT user_id, title FROM later l
  WHERE title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = l.user_id AND c.title = l.title))
, made AS (SELECT user_id, count(*) AS n FROM recs GROUP BY user_id)
, hit AS (SELECT user_id, count(*) AS n FROM recs JOIN later USING (user_id, title) GROUP BY user_id)
, found AS (SELECT user_id, count(*) AS n FROM fresh GROUP BY user_id)
SELECT t.user_id, coalesce(made.n, 0) AS recommended, coalesce(hit.n, 0) AS hits, coalesce(found.n, 0) AS new_titles
FROM rec_targets t LEFT JOIN made USING (user_id) LEFT JOIN hit USING (user_id) LEFT JOIN found USING (user_id)
"""
)
TITLE_COOCCURRENCE_SQL = (
    "WITH"
    + CLEAN_CLICKS_CTE
    + """
, watched AS (SELECT DISTINCT user_id, title FROM clean WHERE user_id IS NOT NULL AND title IS NOT NULL)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS accounts
FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.title < b.title
GROUP BY ALL HAVING count(*) >= 10
"""
)
