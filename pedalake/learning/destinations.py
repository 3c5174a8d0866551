"""Predicts at checkout where a bike is likely to be returned."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.learning.features import HOLDOUT_START, indicator, starts_before
from pedalake.models.silver import exclude_over_24h_trips
from pedalake.operators.joins import join_lookup
from pedalake.operators.ranking import top_n_per_group
from pedalake.schemas import STATION_PAIR_KEYS
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse

NAME = "destination"

# Stations open and close, so a trip's weight halves with each year of age, up to this many years.
_RECENT_YEARS = 8


def predict_destinations(
    trips: DataFrame,
    warehouse: Warehouse,
    count: int = 5,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit, save and evaluate the model, and return each holdout trip's end_station_id and top candidates.

    ``trips`` may include trips that never docked, which are scored like any other.
    """
    eligible = exclude_over_24h_trips(trips).where(
        F.col("start_station_id").isNotNull()
    )
    eligible = materialize(eligible.select("ride_id", *STATION_PAIR_KEYS, "started_at"))
    is_docked = F.col("end_station_id").isNotNull()
    training = eligible.where(starts_before(holdout_start) & is_docked)
    model = warehouse.table(f"models.{NAME}").replace(
        fit(training, count, holdout_start)
    )
    holdout = eligible.where(~starts_before(holdout_start))
    scored = score(holdout, model).select("ride_id", "end_station_id", "candidates")

    baseline = _top_candidates(
        training.groupBy("end_station_id").agg(F.count("*").alias("weight")), [], count
    ).scalar()
    labeled = scored.where(is_docked).withColumn("commonest", baseline)
    metrics = labeled.agg(
        F.count("*").alias("trips"),
        F.avg(indicator("array_contains(candidates, end_station_id)")).alias(
            "hit_rate"
        ),
        F.avg(indicator("array_contains(commonest, end_station_id)")).alias(
            "baseline_hit_rate"
        ),
    )
    warehouse.report(NAME, **metrics.first().asDict())
    return scored


def fit(training: DataFrame, count: int, as_of: date) -> DataFrame:
    """Return each start station's top destinations as ``candidates``, plus the global list under a null station id."""
    age_years = F.floor(F.datediff(F.lit(as_of.isoformat()), "started_at") / 365)
    weight = F.sum(
        F.pow(F.lit(2), F.greatest(_RECENT_YEARS - age_years, F.lit(0)))
    ).alias("weight")
    weights = training.groupingSets(
        [STATION_PAIR_KEYS, ["end_station_id"]], *STATION_PAIR_KEYS
    ).agg(weight)
    return _top_candidates(weights, ["start_station_id"], count)


def score(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``candidates``: the start station's top destinations, padded from the global list."""
    global_top = (
        model.where(F.col("start_station_id").isNull()).select("candidates").scalar()
    )
    empty = F.array().cast("array<string>")
    joined = join_lookup(trips, model, ["start_station_id"], "left").withColumn(
        "overall", F.coalesce(global_top, empty)
    )
    padded = F.slice(
        F.array_union(F.coalesce("candidates", empty), "overall"), 1, F.size("overall")
    )
    return joined.withColumn("candidates", padded).drop("overall")


def _top_candidates(weights: DataFrame, keys: list[str], count: int) -> DataFrame:
    order_by = [F.desc("weight"), F.asc("end_station_id")]
    top_n = (
        top_n_per_group(weights, keys, order_by, count, "place")
        if keys
        else weights.orderBy(*order_by).limit(count)
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("weight"), "end_station_id")))
    return top_n.groupBy(*keys).agg(ranked["end_station_id"].alias("candidates"))
