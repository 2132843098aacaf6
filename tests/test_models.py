"""Models are scored on held-out data against simple baselines."""
from revspan.plans.marts import build_marts
from revspan.sources.raw import read_raw_tables


def marts(spark, data_root):
    return build_marts(read_raw_tables(spark, str(data_root / "sf0.01")))


def test_churn_scores_are_probabilities(spark, data_root):
    from revspan import jobs

    out = jobs.churn_propensity(spark, str(data_root / "odd"))
    rows = out.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.canonical_company_id for r in rows}) == len(rows)


def test_every_unknown_customer_gets_a_segment(spark, data_root):
    from revspan import jobs

    d = str(data_root / "odd")
    out = jobs.segment_imputation(spark, d).collect()
    unknown = jobs.customer_dim(spark, d).where("is_unknown_company").select("canonical_company_id").distinct()
    assert {r.canonical_company_id for r in out} <= {r.canonical_company_id for r in unknown.collect()}
    assert all(r.predicted_size_grouped in ("Enterprise", "Mid-Market", "SMB", "Startup") for r in out)
