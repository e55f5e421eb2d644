"""Jobs that sample and split the training and test data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch import campaign
from ebbwatch.functions.months import month_index
from ebbwatch.functions.numbers import null_to_zero
from ebbwatch.operators import labels, sampling
from ebbwatch.operators.cleaning import coerce_text_numbers, join_snapshots
from ebbwatch.operators.columns import WITHOUT_PERSONAL_LOANS
from ebbwatch.schema import KEYS, LABEL, MONTH, TEXT_NUMBER_COLUMNS
from ebbwatch.sources.store import OutputStore
from ebbwatch.sources.tables import TRAINING_PLANS, read_extract, read_table

DATASET = "conjunto"

# Number of months until a snapshot's label becomes available.
_LABEL_DELAY = 2


def training_sets_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the snapshots into ``train`` (undersampled), ``test`` and ``predict`` datasets.

    Writes the noise columns, keys and features to ``set_features`` and the labels to
    ``set_targets``, both partitioned by dataset. ``set_sizes`` holds the class counts per dataset.
    """
    store = OutputStore.open(spark, output_dir, "training_sets")
    months_by_dataset = {
        "train": campaign.TRAIN_MONTHS,
        "test": campaign.TEST_MONTHS,
        "predict": (campaign.PREDICTION_MONTH,),
    }
    all_months = [month for months in months_by_dataset.values() for month in months]
    dataset_expr = F.coalesce(
        *(
            F.when(F.col(MONTH).isin(*months), name)
            for name, months in months_by_dataset.items()
        )
    )
    extract_df = read_extract(spark, data_dir)
    labeled_keys_df = labels.label_keys(extract_df, all_months).withColumn(
        DATASET, dataset_expr
    )
    is_train = F.col(DATASET) == "train"
    sampled_keys_df = labeled_keys_df.filter(
        ~is_train | sampling.exact_undersample_filter(labeled_keys_df.filter(is_train))
    )
    store.write_table(
        "set_targets", labels.with_targets(sampled_keys_df), partition_by=[DATASET]
    )

    targets_df = store.read("set_targets")
    store.write_csv("set_sizes", labels.count_rows_by_class(targets_df, DATASET))
    snapshots_df = join_snapshots(
        targets_df.select(*KEYS, DATASET), extract_df, all_months
    )
    features_df = coerce_text_numbers(WITHOUT_PERSONAL_LOANS.apply(snapshots_df))
    store.write_table(
        "set_features", sampling.with_noise_columns(features_df), partition_by=[DATASET]
    )
    return (
        store.read("set_features")
        .join(targets_df, [*KEYS, DATASET])
        .select(
            *KEYS, DATASET, LABEL, *TEXT_NUMBER_COLUMNS, *sampling.noise_column_names()
        )
    )


def customer_undersample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample by customer, keeping all churners and exactly 10% of retained customers.

    Writes the sample with all columns, in random row order.
    """
    store = OutputStore.open(spark, output_dir, "undersample")
    sample_df = sampling.undersample_customers(
        read_extract(spark, data_dir), campaign.TUNING_MONTHS
    )
    store.write_table("undersample", sampling.shuffle_rows(sample_df))
    return store.read("undersample").select(*KEYS, LABEL, sampling.SAMPLED)


def bernoulli_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all churn rows, plus the non-churn rows of a 10% Bernoulli sample of customers."""
    labeled_keys_df = labels.label_keys(
        read_extract(spark, data_dir), campaign.TRAIN_MONTHS
    )
    return labeled_keys_df.filter(sampling.undersample_filter())


def public_private_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 50 label-stratified splits (30% public, 70% private) of the last test month."""
    labeled_keys_df = labels.label_keys(
        read_extract(spark, data_dir), [campaign.LAST_TEST_MONTH]
    )
    return sampling.stratified_splits(labeled_keys_df.drop(MONTH), [LABEL])


def training_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's training rows. ``fuga`` flags leakage from labels not yet available."""
    labeled_keys_df = labels.label_keys(read_extract(spark, data_dir))
    plan_months_df = read_table(spark, data_dir, TRAINING_PLANS).withColumn(
        MONTH, F.explode_outer(F.array_distinct(F.array_compact("meses_train")))
    )
    positive_count = F.col("baja_2") + F.when(F.col("binaria") == 2, 0).otherwise(
        F.col("baja_1")
    )
    has_leakage = (
        month_index(F.col(MONTH)) > month_index(F.col("mes_objetivo")) - _LABEL_DELAY
    )
    return (
        plan_months_df.join(
            labels.count_rows_by_class(labeled_keys_df, MONTH), MONTH, "left"
        )
        .groupBy("nombre", "mes_objetivo")
        .agg(
            F.count(MONTH).alias("n_meses"),
            (F.count(MONTH) - F.count("filas")).alias("meses_sin_datos"),
            null_to_zero(F.sum(F.col("filas") - F.col("sin_clase"))).alias("n_filas"),
            null_to_zero(F.sum("sin_clase")).alias("n_sin_clase"),
            null_to_zero(F.sum(positive_count)).alias("n_positivos"),
            (F.count_if(has_leakage) > 0).alias("fuga"),
        )
    )
