"""Customer and vehicle analytics: aggregates, approximations and latest-year model backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docledger.models.plates import PlateModel
from docledger.models.quantities import QuantityModel
from docledger.models.trips import forecast_trips
from docledger.operators import companies, estimates, statistics
from docledger.plans.repair import suggest_missing_plates
from docledger.schemas import DELIVERIES, FLEET
from docledger.sources.store import Store
from docledger.sources.tables import read_table, read_tables


def customer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries by year, company and site, with subtotals."""
    return statistics.compute_customer_volumes(read_table(spark, data_dir, DELIVERIES))


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries in date order per company and year, with a running total of quantity."""
    return statistics.build_customer_statements(read_table(spark, data_dir, DELIVERIES))


def recording_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery-to-recording lag, which shows how long monthly reports keep changing."""
    return statistics.compute_recording_delay(read_table(spark, data_dir, DELIVERIES))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a company name to its most frequent spelling."""
    return companies.cluster_company_names(read_table(spark, data_dir, DELIVERIES))


def similar_company_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names that likely refer to the same customer."""
    return companies.find_similar_pairs(read_table(spark, data_dir, DELIVERIES))


def approx_customers_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and destination counts per month, per year and overall."""
    return estimates.estimate_distinct_customers(
        read_table(spark, data_dir, DELIVERIES)
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load quantiles per vehicle and year."""
    return estimates.estimate_load_quantiles(read_table(spark, data_dir, DELIVERIES))


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which destinations account for a significant share of each year's trips."""
    return estimates.estimate_top_destinations(read_table(spark, data_dir, DELIVERIES))


def _latest_year(deliveries: DataFrame) -> int:
    (latest_date,) = deliveries.agg(F.max("doc_date")).first()
    return (latest_date or date.today()).year


def _split_train_test(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = col("doc_date") < date(_latest_year(deliveries), 1, 1)
    return deliveries.filter(is_train), deliveries.filter(~is_train)


def suggest_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier years and return actual and predicted plates for the latest year.

    The same model is also used to store suggestions for quarantine rows with a missing plate.
    """
    store = Store.preview(spark, data_dir)
    fleet = store.read(FLEET)
    train_df, test_df = _split_train_test(store.read(DELIVERIES))
    model = PlateModel.fit(train_df, fleet)
    suggest_missing_plates(store, model)
    predictions = model.suggest(test_df.join(fleet, "plate", "left_semi"))
    return predictions.select("id", "plate", "suggested_plate", "confidence")


def flag_misread_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous quantities in the latest year using a model trained on earlier years."""
    train_df, test_df = _split_train_test(read_table(spark, data_dir, DELIVERIES))
    predictions = QuantityModel.fit(train_df).flag(test_df.filter("quantity > 0"))
    return predictions.select("id", "quantity", "expected_quantity", "suspicious")


def forecast_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's daily trips in the latest year with a forecast from earlier years."""
    deliveries, fleet = read_tables(spark, data_dir, DELIVERIES, FLEET)
    return forecast_trips(deliveries, fleet, _latest_year(deliveries))
