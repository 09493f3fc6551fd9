"""Jobs that judge what is served: which published run stays in service, what
the models would have chosen, and how the serving policies compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import FEATURES, JobConfig
from clickwright.functions.payloads import CREATIVE_FEATURE_LEAVES
from clickwright.functions.text import feature_token
from clickwright.operators import encode, metrics
from clickwright.plans.logs import clicks, examples, impressions
from clickwright.plans.published import REGISTRY_COLUMNS, merge_runs, published_weights
from clickwright.session import lasting_path, materialize
from clickwright.sources import logs
from clickwright.sources.versions import write_next

LEAST_LOSS = 1e-9  # by which the newest run must be worse to go


def last_two_runs(weights: DataFrame) -> DataFrame:
    """(segment, new_model_id, old_model_id): each creative's newest run and the one before, if any."""
    runs = weights.groupBy("segment", "model_id").agg(F.max("trained_at").alias("trained_at"))

    def newest(of):
        return of.groupBy("segment").agg(F.max(F.struct("trained_at", "model_id"))["model_id"].alias("model_id"))

    new = newest(runs)
    old = newest(runs.join(new, ["segment", "model_id"], "left_anti"))
    return new.withColumnRenamed("model_id", "new_model_id").join(
        old.withColumnRenamed("model_id", "old_model_id"), "segment", "left")


def _tokens(rows: DataFrame, fields=FEATURES, carry=()) -> DataFrame:
    return encode.field_values(rows, fields, carry).withColumn("token", feature_token("field", "value"))


def compare_runs(rows: DataFrame, weights: DataFrame, runs: DataFrame) -> DataFrame:
    """(segment, rows, clicks, new_loss, old_loss): both runs' mean log-loss on the same examples.

    ``weights`` has one line per run and token.  Each example token is looked up once for both runs."""
    pair = weights.join(runs, "segment").groupBy("segment", "token").agg(*[
        F.coalesce(F.max(F.when(F.col("model_id") == F.col(f"{run}_model_id"), F.col("weight"))), F.lit(0.0)).alias(run)
        for run in ("new", "old")])
    bias = pair.where("token = 'bias'").select("segment", F.col("new").alias("new_bias"), F.col("old").alias("old_bias"))
    tokens = _tokens(rows.join(runs, "segment", "left_semi"), carry=("row_id", "segment", "click"))
    scored = tokens.join(pair, ["segment", "token"], "left").groupBy("row_id", "segment", "click").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")).join(bias, "segment", "left")

    def loss(run):
        z = F.coalesce(F.col(run), F.lit(0.0)) + F.coalesce(F.col(f"{run}_bias"), F.lit(0.0))
        return F.avg(metrics.log_loss(z)).alias(f"{run}_loss")

    return scored.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), F.sum("click").cast("long").alias("clicks"),
                                         loss("new"), loss("old"))


def model_release_check(spark: SparkSession, tables_dir: str, serving_path: str | None = None,
                        config: JobConfig = JobConfig()) -> DataFrame:
    """Decide per creative with two published runs which of the last two serves.

    The previous run returns if it predicts the logged clicks better.  The
    weights that then serve, of all creatives, become the next version of the
    table at ``serving_path``."""
    weights = materialize(published_weights(spark, tables_dir).dropDuplicates(["segment", "model_id", "token"]), "runs")
    runs = last_two_runs(weights)
    rows = encode.with_row_ids(examples(spark, tables_dir, config).withColumnRenamed("maindsrowid", "segment"))
    both = runs.where("old_model_id IS NOT NULL")
    checked = both.join(compare_runs(rows, weights, both), "segment", "left").fillna(0, ["rows", "clicks"])
    decision = (F.when(F.col("rows") == 0, "no_traffic")
                .when(F.col("new_loss") - F.col("old_loss") > LEAST_LOSS, "roll_back").otherwise("keep_new"))
    checked = materialize(checked.withColumn("decision", decision), "decisions")
    back = checked.where("decision = 'roll_back'").select("segment", F.col("old_model_id").alias("back_to"))
    serving = runs.join(back, "segment", "left").select(
        "segment", F.coalesce("back_to", "new_model_id").alias("model_id"))
    write_next(weights.join(serving, ["segment", "model_id"], "left_semi").select(*REGISTRY_COLUMNS),
               serving_path or lasting_path(spark, "serving-models", tables_dir))
    return checked.select("segment", "new_model_id", "old_model_id", "rows", "clicks", "new_loss", "old_loss", "decision")


def serving_choice_replay(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> DataFrame:
    """The click rate each ad would have if the published models chose its creative.

    Randomly served requests tell it: those whose random creative is also the
    models' choice count, weighted by how seldom that creative was served.  A
    candidate's own fields and bias are summed once per candidate; the request's
    fields are looked up once for all candidates of its ad together, as vectors
    with one number for each."""
    weights = merge_runs(None, published_weights(spark, tables_dir))
    served = [f for f in FEATURES if f not in CREATIVE_FEATURE_LEAVES]
    feed = logs.read_named(spark, tables_dir, "creative_feed").where("rowid = main_ds_row_id")
    feed = feed.select(F.col("rowid").alias("segment"), F.col("adid").cast("string").alias("adid"), *CREATIVE_FEATURE_LEAVES)
    feed = materialize(feed.join(weights, "segment", "left_semi"), "candidates")
    own = (_tokens(feed, CREATIVE_FEATURE_LEAVES, ("segment",)).select("segment", "token")
           .union(feed.select("segment", F.lit("bias"))).join(weights, ["segment", "token"], "left")
           .groupBy("segment").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("own")))
    # In binary order, so that the first of equal scores has the least id.
    ads = feed.join(own, "segment").groupBy("adid").agg(F.sort_array(F.collect_list(F.struct("segment", "own"))).alias("candidates"))
    places = ads.select("adid", F.size("candidates").alias("n"), F.posexplode("candidates.segment").alias("place", "segment"))
    vectors = places.join(weights.select("segment", "token", "weight"), "segment").groupBy("adid", "n", "token").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "weight"))).alias("at")).select("adid", "token", F.transform(
            F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.coalesce(F.col("at")[i], F.lit(0.0))).alias("vector"))

    rows = examples(spark, tables_dir, config).withColumnRenamed("maindsrowid", "segment").where("modeltype = 'RANDOM'")
    rows = encode.with_row_ids(rows.join(feed.select("segment", "adid"), ["segment", "adid"], "left_semi"))
    # A row has one vector for each of its fields at most.
    scored = (_tokens(rows, served, ("row_id", "segment", "click", "adid")).join(vectors, ["adid", "token"], "left")
              .groupBy("row_id", "segment", "click", "adid").agg(F.collect_list("vector").alias("vectors")).join(ads, "adid"))
    z = F.aggregate("vectors", F.col("candidates.own"), lambda total, more: F.zip_with(total, more, lambda a, b: a + b))
    scored = scored.select("adid", "segment", "click", "candidates", z.alias("z")).withColumn(
        "choice", F.col("candidates.segment")[(F.array_position("z", F.array_max("z")) - 1).cast("int")])
    matched = F.col("choice") == F.col("segment")
    by_creative = scored.groupBy("adid", "segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").alias("clicks"), F.count_if(matched).alias("matched_rows"),
        F.count_if(matched & (F.col("click") == 1)).alias("matched_clicks"))
    return by_creative.groupBy("adid").agg(
        F.sum("rows").alias("rows"), F.sum("clicks").cast("long").alias("clicks"),
        (F.sum("clicks") / F.sum("rows")).alias("ctr"), F.sum("matched_rows").alias("matched_rows"),
        F.sum("matched_clicks").alias("matched_clicks"),
        F.try_divide(F.sum(F.col("matched_clicks") / F.col("rows")), F.sum(F.col("matched_rows") / F.col("rows"))).alias("policy_ctr"))


def serving_policy_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad and serving policy, its click rate against random serving of the
    same ad: the relative lift and the z score of the difference."""
    requests = impressions(spark, tables_dir).where("modelType IS NOT NULL").select(
        "adid", F.col("modelType").alias("policy"), "adrequestid").distinct()
    clicked = clicks(spark, tables_dir).select("adrequestid").distinct().withColumn("clicked", F.lit(1))
    rates = requests.join(clicked, "adrequestid", "left").groupBy("adid", "policy").agg(
        F.count(F.lit(1)).alias("requests"), F.count("clicked").alias("clicked"))
    rates = rates.withColumn("ctr", F.col("clicked") / F.col("requests"))
    random = rates.where("policy = 'RANDOM'").select(
        F.col("adid").alias("adid0"), F.col("requests").alias("r0"), F.col("clicked").alias("c0"), F.col("ctr").alias("ctr0"))
    both = rates.join(random, rates["adid"].eqNullSafe(random["adid0"]) & (F.col("policy") != "RANDOM"), "left")
    p = (F.col("clicked") + F.col("c0")) / (F.col("requests") + F.col("r0"))
    deviation = F.sqrt(p * (1 - p) * (1 / F.col("requests") + 1 / F.col("r0")))
    return both.select("adid", "policy", "requests", "clicked", "ctr", (F.try_divide("ctr", "ctr0") - 1).alias("lift"),
                       F.try_divide(F.col("ctr") - F.col("ctr0"), deviation).alias("z"))
