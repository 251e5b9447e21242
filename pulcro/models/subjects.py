"""Text models for cleaned ticket subjects: category classification, and clustering to propose new categories."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import let
from pulcro.operators.lookup import join_lookup, fits_broadcast
from pulcro.session import checkpoint

_SMOOTHING = 0.1
_CLUSTER_DIMENSIONS = 1 << 13
_MIN_STOP_WORD_COUNT = 10
_WORDS_PER_CLUSTER_NAME = 3

# Band 0 holds the common categories (at most 148). Each subsequent band holds categories e times rarer.
_PRIOR_BAND_EXPR = "int(greatest(ceil(-log_prior) - 5, 0))"
_ROUNDING_MARGIN = 1e-6
_MIN_FREQUENT_TERM_COUNT = 32


def tokenize_subject() -> Column:
    """Split ``asunto`` into words, excluding numbers. A null subject yields an empty array."""
    return F.regexp_extract_all(F.expr("nvl(asunto, '')"), F.lit(r"\p{L}{2,}"), 0)


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model stored as a DataFrame, so it scales to any number of terms and categories.

    ``evidence`` has one row per observed ``term`` and ``category`` pair, with the category's ``log_prior``,
    its log-likelihood for an unseen term (``log_unseen``), and the term's ``gain`` over that baseline.
    The empty term is the fallback for subjects with no known terms and maps to the most frequent category.
    """

    evidence: DataFrame

    def save(self, path: str) -> None:
        """Write the model as Parquet."""
        self.evidence.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))


def fit_category_model(tickets: DataFrame) -> CategoryModel | None:
    """Fit a ``known_category`` classifier on the unigrams and bigrams of ``asunto``. Return ``None`` for empty input."""
    # Append the empty term to every ticket so that a single pass counts both terms and tickets.
    term = F.explode(F.array_append(_extract_terms(tokenize_subject()), "")).alias(
        "term"
    )
    counts = checkpoint(
        tickets.select(F.expr("known_category AS category"), term)
        .groupBy("term", "category")
        .count()
    )
    category_totals = counts.groupBy("category").agg(
        F.expr("sum(IF(term = '', count, 0)) AS n"),
        F.expr("sum(IF(term = '', 0, count)) AS n_uses"),
    )
    n_tickets, top_category = category_totals.selectExpr(
        "sum(n)", "min(struct(-n, category)).category"
    ).first()
    if not n_tickets:
        return None
    term_counts = counts.where("term <> ''")
    n_terms = term_counts.select("term").distinct().count()
    evidence = join_lookup(
        term_counts, category_totals, ["category"], weight="n_uses", spread_by=["term"]
    ).selectExpr(
        "term",
        "category",
        f"ln(n / {n_tickets}) AS log_prior",
        f"ln({_SMOOTHING}D / (n_uses + {_SMOOTHING * n_terms}D)) AS log_unseen",
        f"log1p(count / {_SMOOTHING}D) AS gain",
    )
    fallback = tickets.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.lit(top_category), *[F.lit(0.0)] * 3
    )
    return CategoryModel(checkpoint(evidence.union(fallback)))


def predict_category(model: CategoryModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_category``: the most likely category sharing a term with the subject, else the most frequent.

    Each distinct token sequence (``wording``) is scored once, and joins salt frequent terms and wordings.
    The number of rare categories, such as typos, grows with the data, so they are grouped into bands by
    size. A band is pruned for a wording if its upper bound is below the best common category's score.
    The result is the same as scoring every category.
    """
    tokenized = tickets.withColumn("words", tokenize_subject()).withColumn(
        "wording", _hash_words("words")
    )
    wordings = checkpoint(_match_vocabulary_terms(tokenized, model.evidence))
    evidence = model.evidence.withColumn("band", F.expr(_PRIOR_BAND_EXPR))
    common = evidence.where("band = 0")
    rare = evidence.where("band > 0")
    choice_expr = "struct(-score AS loss, category)"

    initial_scores = _scores(
        wordings, common.unionByName(_compute_band_upper_bounds(rare)), ["term"]
    )
    best_common = checkpoint(
        initial_scores.groupBy("wording", "n_tickets").agg(
            F.expr(f"min({choice_expr}) FILTER (WHERE band = 0) AS choice"),
            F.expr(
                "collect_list(struct(band, score)) FILTER (WHERE band > 0) AS ceilings"
            ),
        )
    )
    bands = best_common.selectExpr("wording", "choice", "inline(ceilings)")
    candidate_bands = bands.where(
        f"choice IS NULL OR score + {_ROUNDING_MARGIN} >= -choice.loss"
    ).select("wording", "band")
    rare_scores = _scores(
        checkpoint(wordings.join(candidate_bands, "wording")), rare, ["term", "band"]
    )
    candidates = best_common.drop("ceilings").union(
        rare_scores.selectExpr("wording", "n_tickets", choice_expr)
    )
    best = candidates.groupBy("wording", "n_tickets").agg(
        F.expr("min(choice).category AS predicted_category")
    )
    predictions = join_lookup(
        tokenized, best, ["wording"], weight="n_tickets", spread_by=tickets.columns
    )
    return predictions.select(*tickets.columns, "predicted_category")


def find_stop_words(tickets: DataFrame) -> DataFrame:
    """Return each frequent ``word`` in ``asunto`` that does not predict ``known_category``, such as ``funciona``.

    A word is a stop word if every category accounts for less than half of its occurrences.
    """
    grouped = tickets.select(
        "known_category", F.explode(tokenize_subject()).alias("word")
    ).groupBy("word", "known_category")
    word_counts = (
        grouped.count()
        .groupBy("word")
        .agg(F.sum("count").alias("uses"), F.max("count").alias("top"))
    )
    return word_counts.where(
        f"2 * top < uses AND uses >= {_MIN_STOP_WORD_COUNT}"
    ).select("word")


def cluster_subjects(
    tickets: DataFrame,
    extra_stop_words: DataFrame | None = None,
    clusters: int = 80,
    seed: int = 7,
) -> DataFrame:
    """Add ``cluster_no`` and a ``proposed_category`` built from the cluster's three most frequent words.

    Runs k-means on L2-normalized, hashed TF-IDF vectors after removing Spanish stop words and any
    ``word`` in ``extra_stop_words``. Identical wordings are deduplicated and weighted by their count.
    The new columns are null only for subjects with no remaining words.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("spanish"))), " "
    )
    tokenized = tickets.withColumn(
        "words", F.sort_array(F.array_except(tokenize_subject(), stop_words))
    )
    tokenized = tokenized.withColumn("wording", _hash_words("words"))
    wordings = checkpoint(
        _remove_stop_words(
            tokenized.groupBy("wording", "words").agg(F.expr("count(*) AS weight")),
            extra_stop_words,
        )
    )
    if wordings.isEmpty():
        return tickets.selectExpr(
            "*", "int(NULL) AS cluster_no", "string(NULL) AS proposed_category"
        )

    stages = [
        HashingTF(
            inputCol="words", outputCol="counts", numFeatures=_CLUSTER_DIMENSIONS
        ),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    vectors = checkpoint(
        Pipeline(stages=stages)
        .fit(wordings)
        .transform(wordings)
        .drop("counts", "weights")
    )
    # The block solver fails if there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, weightCol="weight", maxIter=12, tol=1e-3, solver="row"
    ).fit(vectors)
    assignments = checkpoint(
        kmeans.transform(vectors).selectExpr(
            *wordings.columns, "prediction + 1 AS cluster_no"
        )
    )

    # Safe to broadcast: there is only one name per cluster.
    labeled = assignments.drop("words").join(
        F.broadcast(_build_cluster_names(assignments)), "cluster_no"
    )
    clustered = join_lookup(
        tokenized, labeled, ["wording"], weight="weight", spread_by=tickets.columns
    )
    return clustered.select(*tickets.columns, "cluster_no", "proposed_category")


def _match_vocabulary_terms(tokenized: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return each distinct ``wording`` with its ``n_tickets`` and in-vocabulary ``terms`` (the empty term if none)."""
    wordings = checkpoint(
        tokenized.groupBy("wording", "words").agg(F.expr("count(*) AS n_tickets"))
    )
    occurrences = wordings.select(
        "wording",
        "n_tickets",
        F.explode(F.array_append(_extract_terms(F.col("words")), "")).alias("term"),
    )
    vocabulary = occurrences.groupBy("term").count().join(evidence, "term", "left_semi")
    matched = join_lookup(
        occurrences,
        vocabulary,
        ["term"],
        weight="count",
        spread_by=["wording"],
        how="inner",
    )
    terms = F.expr(
        "IF(count(*) = 1, array(''), collect_list(nullif(term, ''))) AS terms"
    )
    return matched.groupBy("wording", "n_tickets").agg(terms)


def _compute_band_upper_bounds(evidence: DataFrame) -> DataFrame:
    """Build evidence for one null category per ``band``, whose score is an upper bound for the band's categories."""
    bands = evidence.groupBy("band").agg(
        F.expr("max(log_prior) AS log_prior"), F.expr("max(log_unseen) AS log_unseen")
    )
    terms = evidence.groupBy("term", "band").agg(
        F.expr("max(log_unseen + gain) AS log_seen")
    )
    return terms.join(F.broadcast(bands), "band").selectExpr(
        "* EXCEPT (log_seen)",
        "string(NULL) AS category",
        "greatest(log_seen - log_unseen, 0) AS gain",
    )


def _scores(wordings: DataFrame, evidence: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each wording's ``score`` for every ``band`` and ``category`` whose evidence matches it on ``keys``."""
    counted = wordings.repartition("wording").withColumn("n_known", F.size("terms"))
    occurrences = counted.withColumn("term", F.explode("terms")).drop("terms")
    evidence_struct = F.struct(*(name for name in evidence.columns if name not in keys))
    evidence_by_key = evidence.groupBy(*keys).agg(
        F.collect_list(evidence_struct).alias("votes")
    )
    lookup = checkpoint(
        occurrences.groupBy(*keys)
        .count()
        .join(evidence_by_key, keys)
        .selectExpr("*", "count * size(votes) AS work")
    )
    # A few frequent terms produce most rows. Broadcasting them separately lets their gains be summed before any shuffle.
    is_frequent = F.col("count") >= _MIN_FREQUENT_TERM_COUNT
    parts = (
        [lookup]
        if fits_broadcast(lookup)
        else [lookup.where(is_frequent), lookup.where(~is_frequent)]
    )
    joined_parts = (
        join_lookup(
            occurrences,
            part,
            keys,
            weight="work",
            spread_by=["wording"],
            how="inner",
            stored=True,
        )
        for part in parts
    )
    return (
        reduce(DataFrame.unionByName, joined_parts)
        .selectExpr("wording", "n_tickets", "n_known", *keys, "inline(votes)")
        .groupBy("wording", "n_tickets", "band", "category")
        .agg(
            F.expr(
                "round(max(log_prior + n_known * log_unseen) + sum(gain), 9) AS score"
            )
        )
    )


def _remove_stop_words(wordings: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    if stop_words is None:
        return wordings.where("size(words) > 0")
    occurrences = checkpoint(wordings).selectExpr(
        "wording", "weight", "explode(words) AS word"
    )
    content_words = (
        occurrences.groupBy("word").count().join(stop_words, "word", "left_anti")
    )
    filtered = join_lookup(
        occurrences,
        content_words,
        ["word"],
        weight="count",
        spread_by=["wording"],
        how="inner",
    )
    return filtered.groupBy("wording", "weight").agg(
        F.collect_list("word").alias("words")
    )


def _build_cluster_names(assignments: DataFrame) -> DataFrame:
    occurrences = assignments.selectExpr(
        "cluster_no", "weight", "explode(words) AS word"
    )
    word_counts = occurrences.groupBy("cluster_no", "word").agg(
        F.sum("weight").alias("uses")
    )
    rank = F.row_number().over(
        Window.partitionBy("cluster_no").orderBy(F.desc("uses"), "word")
    )
    top_words = word_counts.withColumn("place", rank).where(
        f"place <= {_WORDS_PER_CLUSTER_NAME}"
    )
    name = F.expr(
        "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS proposed_category"
    )
    return top_words.groupBy("cluster_no").agg(name)


def _hash_words(words_col: str) -> Column:
    """Hash a word array into a compact join key, since it may hold thousands of words."""
    return F.md5(F.array_join(words_col, " "))


def _extract_terms(words: Column) -> Column:
    """Return the distinct unigrams and bigrams. ``words`` is bound once, or Spark may re-evaluate it per bigram."""

    def add_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.array_union(
            tokens,
            F.transform(
                next_tokens, lambda token, i: F.concat_ws(" ", tokens[i], token)
            ),
        )

    return let(words, add_bigrams)
