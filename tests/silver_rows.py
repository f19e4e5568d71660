"""Build small silver tables from partial raw rows. By default, each row has a unique id and belongs to customer 'C'."""

from datetime import date

from revlake.layers import silver
from tests.support import make_dataframe

AS_OF = date(2024, 1, 20)


def raw_subscriptions(spark, *rows):
    defaults = {"customer_id": "C", "status": "active", "mrr": "10"}
    return make_dataframe(
        spark,
        "raw_subscriptions",
        [{"subscription_id": str(n)} | defaults | row for n, row in enumerate(rows)],
    )


def raw_feedbacks(spark, *rows):
    return make_dataframe(
        spark,
        "raw_feedbacks",
        [
            {"feedback_id": str(n), "customer_id": "C"} | row
            for n, row in enumerate(rows)
        ],
    )


def subscriptions(spark, *rows):
    return silver.subscriptions(raw_subscriptions(spark, *rows), AS_OF)


def feedbacks(spark, *rows):
    return silver.feedbacks(raw_feedbacks(spark, *rows))


def customers(spark, *rows):
    return silver.customers(
        make_dataframe(
            spark, "raw_customers", [{"customer_id": "C"} | row for row in rows]
        ),
        AS_OF,
    )
