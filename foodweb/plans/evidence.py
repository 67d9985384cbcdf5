"""What the diets rest on: the records behind each prey rank of a predator, and what follows from them.

A record supports a predator's rank name if its predator term stands for that predator and its prey term has the name.
Records are matched by their pair of terms. Thus those of a prey that everyone eats spread over its predators instead of
meeting in one task, and the dictionary is looked up once for each pair instead of once for each record.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodweb.functions import columns as C
from foodweb.operators import edges as E
from foodweb.operators import resolve as R
from foodweb.plans.diet import PRED, PREY, DietPlan, RankPass
from foodweb.plans.study import plan_for

#: The predator as a record gives it; `pred_id` and `pred_name` are the dictionary entry that it stands for.
GIVEN = ("given_id", "given_name")
DEEPEST_SEA_M = 11_000


class Evidence:
    """Links between the records of a plan and the majority rank names of its predators."""

    def __init__(self, plan: DietPlan, rank: str = "order"):
        self.plan = plan
        self.ranks: RankPass = plan.rank_pass(rank)

    @cached_property
    def supports(self) -> DataFrame:
        """For each pair of provided terms, the predator entries and majority rank names that it supports."""
        names = self.ranks.clean_entries.where(F.col("rank_id").isNotNull()).select(*PREY, C.rename_exact("rank_name", self.ranks.synonyms).alias("rank_name"))
        names = names.distinct().join(self.ranks.majority, "rank_name", "left_semi")
        pairs = self.plan.edges.select(F.col("pred_id").alias("given_id"), F.col("pred_name").alias("given_name"), *PREY).distinct()
        fish = self.plan.fish_links.select("term_id", "term_name", F.col("resolved_id").alias("pred_id"), F.col("resolved_name").alias("pred_name"))
        found = R.join_on_terms(R.join_on_terms(pairs, fish, GIVEN, ("term_id", "term_name")), names, PREY)
        return self.plan.staged(found.select(*GIVEN, *PREY, *PRED, "rank_name"), "supports")

    def records(self, *columns) -> DataFrame:
        """Feeding records by their provided terms, with these columns of the records."""
        rows = E.orient(self.plan.records, keep=columns)
        return rows.withColumnsRenamed(dict(zip(PRED, GIVEN, strict=True)))

    def of(self, records: DataFrame) -> DataFrame:
        """One row for each of `records` and predator rank name that it supports."""
        return R.join_on_terms(records, self.supports, (*GIVEN, *PREY))

    @cached_property
    def by_rank(self) -> DataFrame:
        """How many records, datasets, prey terms and publications each prey rank of a predator rests on.

        Publications can be kilobytes long, so digests of 128 bits are counted in their place.
        """
        rows = self.of(self.records("record_id", "dataset_id", F.unhex(F.md5("reference_citation")).alias("reference")))
        return rows.groupBy(*PRED, "rank_name").agg(
            F.count_distinct("record_id").alias("n_records"), F.count_distinct("dataset_id").alias("n_datasets"),
            F.count_distinct(F.struct(*PREY)).alias("n_prey_terms"), F.count_distinct("reference").alias("n_references"))

    @cached_property
    def by_latitude(self) -> DataFrame:
        """Predators, prey ranks and mean breadth in each band of ten degrees; latitude 90 belongs to the last one."""
        band = F.least(F.floor(F.col("latitude") / 10) * 10, F.lit(80)).cast("int").alias("band_south")
        rows = self.records("latitude").where(F.col("latitude").between(-90, 90)).select(*GIVEN, *PREY, band).distinct()
        eaten = self.plan.staged(self.of(rows).select("band_south", *PRED, "rank_name").distinct(), "eaten_by_band")
        breadth = eaten.groupBy("band_south", *PRED).count().groupBy("band_south").agg(
            F.count("*").alias("n_predators"), (F.sum("count") / F.count("*")).alias("mean_breadth"))
        names = eaten.select("band_south", "rank_name").distinct().groupBy("band_south").agg(F.count("*").alias("n_orders"))
        return breadth.join(names, "band_south").select("band_south", "n_predators", "n_orders", "mean_breadth")

    @cached_property
    def environment(self) -> DataFrame:
        """Where each predator was seen to eat, and in how many records, beside its breadth.

        A record counts once for a predator, whatever it supports. If it was delivered with several latitudes or depths,
        each of them counts once.
        """
        within = lambda column, low, high: F.when(F.col(column).between(low, high), F.col(column)).alias(column)
        rows = self.of(self.records("record_id", within("latitude", -90, 90), within("depth_m", 0, DEEPEST_SEA_M)))
        # -0.0 and 0.0 are one value for grouping, and so for each of the three steps.
        rows = self.plan.staged(rows.select(*PRED, "record_id", "latitude", "depth_m").distinct(), "places_by_predator")
        mean = lambda column, value: (rows.where(F.col(column).isNotNull()).select(*PRED, "record_id", column).distinct()
                                      .groupBy(*PRED).agg(F.avg(value)))
        records = rows.select(*PRED, "record_id").distinct().groupBy(*PRED).agg(F.count("*").alias("n_records"))
        latitude = mean("latitude", F.abs("latitude")).toDF(*PRED, "mean_abs_latitude")
        depth = mean("depth_m", F.col("depth_m")).toDF(*PRED, "mean_depth_m")
        found = self.ranks.breadth.select(*PRED, "n_ranks").join(records, list(PRED)).join(latitude, list(PRED), "left").join(depth, list(PRED), "left")
        return found.select(*PRED, "n_ranks", "n_records", "mean_abs_latitude", "mean_depth_m")

    @cached_property
    def sources(self) -> DataFrame:
        """Datasets and publications whose records support a diet, with the number of records and predators.

        Citations are long, so a digest of 128 bits stands for each source until its records are counted.
        """
        source = ("dataset_id", "reference_citation", "reference_doi")
        digest = F.unhex(F.md5(F.to_json(F.struct(*source)))).alias("source")
        counts = self.of(self.records("record_id", digest)).groupBy("source").agg(
            F.count_distinct("record_id").alias("n_records"), F.count_distinct(F.struct(*PRED)).alias("n_predators"))
        texts = self.records(digest, *source).groupBy("source").agg(F.first(F.struct(*source)).alias("text"))
        return counts.join(texts, "source").select("text.*", "n_records", "n_predators")

    @cached_property
    def without_each_dataset(self) -> DataFrame:
        """Predators whose breadth changes if one dataset is left out, with their breadth then.

        All predators of a prey term vote alike, as its names come from the dictionary. So a vote stays as it is until the
        last record of the prey is gone, and two things can take a rank name from a predator. Either all records that
        support it there are of one dataset, or all records of the prey terms for which the name won are, so that it is
        no majority name without that dataset. The range of dataset ids behind either tells whether there is only one.
        """
        low, high = F.min("low").alias("low"), F.max("high").alias("high")
        only = F.when(F.col("low") == F.col("high"), F.col("low"))
        pairs = self.records("dataset_id").groupBy(*GIVEN, *PREY).agg(F.min("dataset_id").alias("low"), F.max("dataset_id").alias("high"))
        behind = self.plan.staged(self.of(pairs).select(*PREY, *PRED, "rank_name", "low", "high"), "dataset_ranges")
        eaten = behind.groupBy(*PRED, "rank_name").agg(low, high).select(*PRED, "rank_name", only.alias("of_predator"))
        by_prey = behind.groupBy(*PREY).agg(low, high)
        won = R.join_on_terms(self.ranks.winners.select(*PREY, "rank_name"), by_prey, PREY).groupBy("rank_name").agg(low, high)
        lost = eaten.join(won.select("rank_name", only.alias("of_name")), "rank_name")
        lost = lost.select(*PRED, F.explode(F.array_distinct(F.array_compact(F.array("of_predator", "of_name")))).alias("dataset_id"))
        counts = lost.groupBy("dataset_id", *PRED).agg(F.count("*").alias("n_lost"))
        return counts.join(self.ranks.breadth, list(PRED)).select("dataset_id", *PRED, "n_ranks", (F.col("n_ranks") - F.col("n_lost")).alias("n_ranks_without"))

    def at_equal_effort(self, observations: int = 20) -> DataFrame:
        """Distinct rank names that a predator is expected to have in a random choice of so many of its observations.

        Each edge whose prey has a winner in the vote is an observation of that name. A name with n of N observations is
        missed with the chance C(N - n, k) / C(N, k), which is a product of k factors and so needs no large binomials.
        """
        pairs = self.plan.namespace_edges.groupBy(*PRED, *PREY).agg(F.count("*").alias("n"))
        seen = R.join_on_terms(pairs, self.ranks.winners.select(*PREY, "rank_name"), PREY).groupBy(*PRED, "rank_name").agg(F.sum("n").alias("n"))
        seen = self.plan.staged(seen, "observations")
        totals = seen.groupBy(*PRED).agg(F.sum("n").alias("n_observations"), F.count("*").alias("n_orders"))
        total, n = F.col("n_observations").cast("double"), F.col("n")
        steps = F.sequence(F.lit(0), F.lit(observations - 1))
        missed = F.when(total - n < observations, 0.0).otherwise(F.aggregate(steps, F.lit(1.0), lambda chance, i: chance * (total - n - i) / (total - i)))
        expected = (seen.join(totals, list(PRED)).where(total >= observations).groupBy(*PRED)
                    .agg(F.greatest(F.lit(1.0), F.sum(1 - missed)).alias("expected_orders")))  # never below 1, also after rounding
        return totals.join(expected, list(PRED), "left").select(*PRED, "n_observations", "n_orders", "expected_orders")


def least_squares(table: DataFrame, response: str, terms: dict[str, str]) -> DataFrame:
    """Ordinary least squares of `response` on an intercept and the columns of `terms`, which maps names to columns.

    Rows with a null are left out. Returns term, estimate, std_error, r_squared and the number of rows as n. With too few
    rows or dependent columns there are no estimates. Only means and sums of products leave Spark.
    """
    rows = table.select(*(F.col(column).cast("double").alias(f"v{i}") for i, column in enumerate([response, *terms.values()]))).dropna()
    size = len(terms) + 1
    n, *means = rows.agg(F.count("*"), *(F.avg(f"v{i}") for i in range(size))).first()
    names = ["intercept", *terms]
    fitted = [(name, None, None) for name in names]
    r_squared = None
    if n > size:
        centred = [F.col(f"v{i}") - means[i] for i in range(size)]
        sums = np.array(rows.agg(*(F.sum(a * b) for a in centred for b in centred)).first(), float).reshape(size, size)
        scale = np.sqrt(np.diag(sums))[1:]
        if scale.all() and np.linalg.matrix_rank(alike := sums[1:, 1:] / np.outer(scale, scale), hermitian=True, tol=1e-10) == size - 1:
            inverse = np.linalg.inv(alike) / np.outer(scale, scale)
            slopes = inverse @ sums[1:, 0]
            residual = max(0.0, sums[0, 0] - slopes @ sums[1:, 0])
            centre = np.array(means[1:])
            spread = residual / (n - size) * np.array([1 / n + centre @ inverse @ centre, *np.diag(inverse)])
            fitted = list(zip(names, [float(means[0] - slopes @ centre), *slopes.tolist()], np.sqrt(spread).tolist(), strict=True))
            r_squared = float(1 - residual / sums[0, 0]) if sums[0, 0] else None
    return table.sparkSession.createDataFrame([(*row, r_squared, n) for row in fitted], "term string, estimate double, std_error double, r_squared double, n long")


def diet_evidence_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, datasets, prey terms and publications behind each prey order of each predator."""
    return Evidence(plan_for(spark, base_dir)).by_rank


def breadth_by_latitude_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """How diet breadth changes from pole to pole."""
    return Evidence(plan_for(spark, base_dir)).by_latitude


def predator_environment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude, depth and number of records of each predator, beside its order breadth."""
    return Evidence(plan_for(spark, base_dir)).environment


def breadth_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far latitude, depth and the number of records explain order breadth."""
    plan = plan_for(spark, base_dir)
    table = plan.staged(Evidence(plan).environment.withColumn("ln_records", F.ln("n_records")), "predator_environment")
    fitted = least_squares(table, "n_ranks", {"abs_latitude": "mean_abs_latitude", "depth_m": "mean_depth_m", "ln_records": "ln_records"})
    return fitted.withColumnRenamed("n", "n_predators")


def study_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets and publications that the diets rest on, with the citations of the datasets."""
    plan = plan_for(spark, base_dir)
    datasets = plan.tables.datasets.select("dataset_id", F.col("citation").alias("dataset_citation"), F.col("doi").alias("dataset_doi"))
    return Evidence(plan).sources.join(datasets, "dataset_id", "left").select(
        "dataset_id", "reference_citation", "reference_doi", "dataset_citation", "dataset_doi", "n_records", "n_predators")


def breadth_leave_one_dataset_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which predators' order breadth rests on a single dataset."""
    return Evidence(plan_for(spark, base_dir)).without_each_dataset


def breadth_at_equal_effort(spark: SparkSession, base_dir: str, observations: int = 20) -> DataFrame:
    """Expected number of prey orders in equally many observations of each predator."""
    return Evidence(plan_for(spark, base_dir)).at_equal_effort(observations)
