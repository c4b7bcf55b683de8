"""Test the arithmetic, multiset, graph and fuzzy matching operators against reference results."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from gainsmith.functions.money import prorate
from gainsmith.operators import bags
from gainsmith.operators.taxpayers import link_taxpayers
from gainsmith.plans.definitions import load_sql_definition
from gainsmith.plans.rematching.queries import suggest_symbol_matches
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import stated, make_trade, write_data_folder


def test_prorate_is_exact_for_rounding_ties_and_large_values(spark):
    random = Random(6)
    cases = [
        (1, 1, 2),
        (-1, 1, 2),
        (3, 1, 2),
        (1, 10**19 - 1, 2 * 10**19),
        (10**18 - 1, 10**19, 10**19 + 7),
    ]
    for _ in range(500):
        amount, part, remainder = (
            random.randint(1, 10 ** random.randint(0, max_exponent))
            for max_exponent in (17, 27, 27)
        )
        cases.append((amount * random.choice([1, -1]), part, part + remainder))
    df = spark.createDataFrame(
        [
            (
                Decimal(amount).scaleb(-4),
                Decimal(part).scaleb(-4),
                Decimal(whole).scaleb(-4),
            )
            for amount, part, whole in cases
        ],
        "amount decimal(18,4), part decimal(28,4), whole decimal(28,4)",
    )
    for amount, part, whole, prorated in df.select(
        "*", prorate(*map(F.col, df.columns), scale=5, places=4)
    ).collect():
        exact = Fraction(amount) * Fraction(part) / Fraction(whole) * 10_000
        assert prorated * 10_000 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_table_comparison_counts_duplicates_and_ignores_column_order(spark):
    expected = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (1, NULL), (2, 'x') AS rows(id, name)"
    )
    actual = spark.sql(
        "SELECT * FROM VALUES (NULL, 1), ('x', 2), ('x', 2) AS rows(name, id)"
    )
    assert_same_rows(bags.compare_tables(expected, actual), [(3, 3, 1, 1, False)])
    assert_same_rows(bags.compare_tables(expected, expected), [(3, 3, 0, 0, True)])
    assert_same_rows(
        bags.diff_rows(expected, actual),
        [(1, None, 2, 1, "missing"), (2, "x", 1, 2, "unexpected")],
    )
    with pytest.raises(ValueError, match="Columns differ"):
        bags.compare_tables(expected, actual.withColumnRenamed("name", "label"))


@pytest.mark.parametrize("prunable", [[], ["name"]])
def test_latest_per_key_handles_nulls_and_duplicates(spark, prunable):
    latest_rows = [(1, 2, None), (2, 1, "twice"), (None, 2, "keyless")]
    other_rows = [
        (1, 1, "old"),
        (1, None, "untimed"),
        latest_rows[1],
        (None, 1, "old"),
        (3, None, "untimed"),
    ]
    df = spark.createDataFrame(other_rows + latest_rows, "id int, at int, name string")
    assert_same_rows(
        bags.latest_per_key(df, ["id"], ["at"], prunable=prunable),
        [*latest_rows, (3, None, None)],
    )
    assert bags.latest_per_key(df.limit(0), ["id"], ["at"], prunable=prunable).isEmpty()


def test_explode_copies_handles_counts_above_array_size_limit(spark):
    df = spark.sql(
        "SELECT n, n AS copies FROM VALUES (1L), (10000L), (10001L), (25000L) AS rows(n)"
    )
    assert_same_rows(bags.explode_copies(df).groupBy("n").count(), df)


def test_link_taxpayers_finds_large_connected_components(table):
    shuffled_ids = Random(7).sample(range(1000, 1150), 150)
    cycle = [
        {"account_id": account_id, "previous_account_id": shuffled_ids[index - 1]}
        for index, account_id in enumerate(shuffled_ids)
    ]
    chain = [
        {"account_id": account_id, "previous_account_id": account_id - 1}
        for account_id in range(70)
    ]
    star = [
        {"account_id": account_id, "tax_ref": " made-up "}
        for account_id in range(500, 800)
    ]
    linked_df = link_taxpayers(table("accounts", cycle + chain + star))
    assert_same_rows(
        linked_df.groupBy("taxpayer_id", "account_count").count(),
        [(1000, 150, 150), (0, 70, 70), (500, 300, 300)],
    )


def test_signature_blocking_finds_all_matches_within_edit_distance_two(spark, tmp_path):
    # Deliberately misspell symbols of varying lengths with up to three edits.
    random, trades, statement_rows = Random(8), [], []
    for account in range(600):
        symbol = "".join(random.choices("ABCÉ", k=random.choice([*range(32), 2000])))
        misspelt = list(symbol)
        for _ in range(random.randint(1, 3)):
            index = random.randint(0, len(misspelt))
            misspelt[index : index + random.randint(0, 1)] = random.choice(["", "X"])
        trades.append(make_trade(symbol, "sell", None, 1, 1, account))
        statement_rows.append(stated("".join(misspelt), 1, 1, 1, account))
    data_dir = write_data_folder(
        tmp_path, tradebook=trades, short_term_statement=statement_rows
    )
    expected_sql = load_sql_definition("suggest_symbol_matches")
    assert (
        assert_matches_sql(
            suggest_symbol_matches(spark, data_dir), expected_sql, data_dir
        )
        > 300
    )
