"""The warehouse's enriched transactions."""

from profitscope.plans.warehouse import enriched_transactions


def test_transactions_meet_their_customers_without_being_sorted(spark):
    transactions = spark.createDataFrame([("O1", "C1"), ("O2", "C9"), ("O3", None)], "OrderID string, CustomerID string")
    customers = spark.createDataFrame([("C1", "Gold"), ("C1", "Silver"), (None, "Basic")], "CustomerID string, tier string")
    joined = enriched_transactions(transactions, customers)
    assert sorted((r.OrderID, r.tier) for r in joined.collect()) == [("O1", "Gold"), ("O1", "Silver"), ("O2", None), ("O3", None)]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
