"""Test data quality job outputs and rule learning. All inline rows are synthetic."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.made_up import create_source_df, sale
from tillhouse.functions.dates import midnight
from tillhouse.monitoring import prices
from tillhouse.quality import gate, learning, repair, rules
from tillhouse.quality.checks import KnownNames
from tillhouse.sources.tables import read_bronze


def test_nulls_pass_all_checks_except_not_null(spark, known, tmp_path):
    bronze = create_source_df(
        spark,
        [
            sale(
                customer_id=None,
                product=None,
                city=None,
                quantity=None,
                order_date=None,
            )
        ],
    )
    assert gate.enforce(bronze, known, str(tmp_path)) == 1


def test_invalid_row_blocks_only_its_own_batch(spark, known, tmp_path):
    bronze = create_source_df(
        spark,
        [sale(batch_id=1), sale(batch_id=2), sale(batch_id=2, order_id=2, city="avon")],
    )
    gate.publish_passing_batches(
        bronze, known, str(tmp_path / "rows"), str(tmp_path / "report")
    )
    outcomes = spark.read.parquet(str(tmp_path / "rows")).select(
        "batch_id", "order_id", "outcome"
    )
    assert collect_sorted_rows(outcomes) == [
        (1, 1, "published"),
        (2, 1, "held"),
        (2, 2, "held"),
    ]


def test_quarantine_preserves_row_count_and_accepted_rows_pass_gate(
    spark, known, awkward_dir, tmp_path
):
    bronze = read_bronze(spark, awkward_dir)
    quarantined = gate.quarantine_failing_rows(bronze, known, str(tmp_path / "rows"))
    accepted = spark.read.parquet(str(tmp_path / "rows" / "outcome=accepted"))
    assert (
        gate.enforce(accepted, known, str(tmp_path / "report"))
        == bronze.count() - quarantined.count()
        > 0
    )


def test_evaluates_rule_suite_exceeding_single_scan_limit(spark):
    bronze = create_source_df(
        spark, [sale(quantity=quantity) for quantity in range(100)]
    )
    suite = [
        {
            "rule_id": n,
            "rule_type": "between",
            "column_name": "quantity",
            "min_value": n,
        }
        for n in range(60)
    ]
    results = rules.evaluate_rules(
        bronze, create_source_df(spark, suite, "quality_rules")
    )
    assert collect_sorted_rows(results) == [
        (n, 100, n, "fail" if n else "pass") for n in range(60)
    ]


def make_batch(batch_id: int, **overrides) -> list[dict]:
    """Build a batch of 20 sales, including two guest sales with a null customer ID."""
    ingested_at = datetime(2025, 1, 1) + timedelta(days=batch_id)
    rows = (
        sale(
            order_id=n,
            customer_id=n if n >= 2 else None,
            amount=10.0 + n,
            quantity=1 + n % 5,
        )
        for n in range(20)
    )
    return [
        row | {"batch_id": batch_id, "ingested_at": ingested_at} | overrides
        for row in rows
    ]


def test_learned_rules_pass_normal_batches_and_flag_anomalies(spark, known):
    history = [row for batch_id in range(1, 11) for row in make_batch(batch_id)]
    invalid_batch = make_batch(0, city="Nowhere", amount=1e6, customer_id=None)
    learned_rules = learning.suggest_rules(
        create_source_df(spark, history + invalid_batch), known
    )
    validation_stats = learned_rules.select(
        "training_batches", "holdout_batches", "holdout_pass_rate"
    )
    assert collect_sorted_rows(validation_stats.distinct()) == [(8, 2, 1.0)]

    def get_failing_columns(rows: list[dict]) -> list[tuple]:
        failed_rules = rules.evaluate_rules(
            create_source_df(spark, rows), learned_rules
        ).filter(col("status") != "pass")
        return collect_sorted_rows(
            failed_rules.join(learned_rules, "rule_id").select("column_name")
        )

    assert get_failing_columns(make_batch(11)) == []
    assert get_failing_columns(make_batch(11, amount=1e6, customer_id=None)) == [
        ("amount",),
        ("customer_id",),
    ]


def test_suggests_no_rules_without_valid_batches(spark, known):
    assert learning.suggest_rules(
        create_source_df(spark, make_batch(1, amount=None)), known
    ).isEmpty()


def test_learned_price_bands_flag_holdout_typos_with_few_false_positives(spark, scales):
    data_dir = str(scales / "sf0.1")
    bronze = read_bronze(spark, data_dir)
    known = KnownNames.read(spark, data_dir)
    is_holdout = col("ingested_at") >= midnight("2025-10-01")
    learned_bands = learning.suggest_price_bands(bronze.filter(~is_holdout), known)
    bands = learned_bands.toDF("product", "min_price", "max_price", "sale_count")

    holdout_df = bronze.filter(is_holdout).join(bands, "product", "semi")
    flagged = set(
        collect_sorted_rows(
            prices.find_price_violations(holdout_df, bands).select("order_id", "amount")
        )
    )
    typos = set(
        collect_sorted_rows(
            prices.find_decimal_shift_errors(holdout_df, known.products).select(
                "order_id", "amount"
            )
        )
    )
    assert len(flagged & typos) >= 0.99 * len(typos) > 0
    assert len(flagged - typos) <= 0.005 * holdout_df.count()


def test_spelling_repair_requires_unambiguous_match_and_otherwise_valid_row(
    spark, known
):
    overrides = [
        {"product": "Cabel"},
        {"city": "Avo"},
        {"product": "Cabel", "amount": 0.0},
        {"city": "E"},
        {},
    ]
    repaired_df = repair.repair_misspelled_names(
        create_source_df(
            spark, [sale(order_id=i, **row) for i, row in enumerate(overrides)]
        ),
        known,
    )
    names = repaired_df.select(
        "order_id", "product", "misspelt_product", "misspelt_city"
    )
    assert collect_sorted_rows(names) == [(0, "Cable", "Cabel", None)]


def test_date_imputation_uses_first_candidate_not_after_ingestion(spark):
    valid_dates = {
        10: "2025-01-02",
        500: "2025-01-02",
        600: "2025-01-08",
        700: "2025-01-02",
        900: "2025-01-03",
    }
    invalid_dates = {
        None: "07.01.2025",
        10: "20250101",
        20: None,
        30: "soon",
        600: "",
        800: "05/01/2025",
        801: "08/01/2025",
    }
    bronze = create_source_df(
        spark,
        [
            sale(order_id=order_id, order_date=text)
            for order_id, text in [*valid_dates.items(), *invalid_dates.items()]
        ],
    )
    assert collect_sorted_rows(
        repair.impute_order_dates(bronze).select("order_id", "repaired_date", "basis")
    ) == [
        (None, date(2025, 1, 7), "text"),
        (10, date(2025, 1, 2), "same_order"),
        *((order_id, date(2025, 1, 2), "neighbours") for order_id in (20, 30, 600)),
        (800, date(2025, 1, 5), "text"),
        (801, None, "none"),
    ]
