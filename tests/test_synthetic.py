import pytest

from tests.support import assert_same_rows
from tillmark.operators import cleaning
from tillmark.sources import synthetic

TODAY = "2025-07-01"


def assert_rates(df, expected_rates):
    actual_rates = df.selectExpr(
        *(f"avg(int({condition}))" for condition in expected_rates)
    ).first()
    assert dict(zip(expected_rates, actual_rates)) == pytest.approx(
        expected_rates, rel=0.1
    )


def test_shoppers_have_expected_defect_rates(spark):
    assert_rates(
        synthetic.generate_dirty_shoppers(spark, TODAY, 40_000),
        {
            "name IS NULL": 0.05,
            "age IS NULL": 0.05,
            "age >= 90": 0.05 / 0.95,
            "age < 18 OR age > 150 OR age BETWEEN 71 AND 89": 0,
            "city = lower(city)": 0.1,
            "profession IS NULL": 0.125,
            "profession = lower(profession)": 0.105,
            "join_date IS NULL": 0.1,
            "join_date NOT LIKE '____-__-__'": 0.3,
        },
    )


def test_purchases_have_expected_defect_rates(spark):
    assert_rates(
        synthetic.generate_dirty_purchases(spark, TODAY, 40_000, shoppers=500),
        {
            "user_id NOT BETWEEN 1 AND 500": 0,
            "amount IS NULL": 0.05,
            "amount LIKE '% '": 0.1 / 0.95,
            "amount LIKE '%,%'": 0.03 / 0.95,
            "category IS NULL": 1 - 0.875 * 0.95,
            "category = lower(category)": 0.2,
            "purchase_date IS NULL": 0.1,
            "purchase_date NOT LIKE '____-__-__'": 0.3 / 0.9,
        },
    )


def test_cleaning_repairs_every_generated_defect(spark):
    shoppers = cleaning.clean_shoppers(
        synthetic.generate_dirty_shoppers(spark, TODAY, 3000), TODAY
    )
    purchases = cleaning.clean_purchases(
        synthetic.generate_dirty_purchases(spark, TODAY), TODAY
    )
    assert (
        shoppers.dropna().filter("age <= 100").count()
        == purchases.dropna().count()
        == 3000
    )
    professions = {row.profession for row in shoppers.collect()}
    assert professions == {*cleaning.PROFESSIONS, cleaning.UNKNOWN_PROFESSION}


def test_rows_depend_only_on_id_and_seed(spark):
    shoppers = synthetic.generate_dirty_shoppers(spark, TODAY, 50)
    assert_same_rows(
        synthetic.generate_dirty_shoppers(spark, TODAY, 900).filter("id <= 50"),
        shoppers,
    )
    assert (
        synthetic.generate_dirty_shoppers(spark, TODAY, 50, seed=7)
        .intersect(shoppers)
        .isEmpty()
    )


def test_half_of_ml_users_are_active(spark):
    assert synthetic.generate_ml_users(spark).filter("is_active = 1").count() == 1000
