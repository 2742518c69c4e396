"""The composed stages on small exports written here (all rows are made up for the test)."""

import datetime as dt

from breadcast.plans.stages import load_data, make_engineering, prepare


def test_stages_from_text_exports(spark, tmp_path):
    start = dt.date(2018, 1, 1)
    lines = [f"C1|007|{start + dt.timedelta(days=i)}|P0|{10 + i % 3}" for i in range(61)]
    lines += ["C1|007|2018-01-03|P0|2.5|", "|007|2018-01-04|P0|4", "NA|007|2018-01-04|P0|4", "C1|007|2018-01-05|P0|"]
    lines += [f"C2|008|{start + dt.timedelta(days=i)}|P0|5" for i in range(60)]
    (tmp_path / "deliveries.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "returns.csv").write_text("C1|007|2018-01-02|P0|1\nC1|007|2018-01-03|P0|0.5\n")
    (tmp_path / "catalog.csv").write_text(
        'procut_code,product_name,category_description,pack_weight_g\nP0,"Bread, white",Dnevni hleb,500\n'
    )
    data = load_data(spark, str(tmp_path / "deliveries.csv"), str(tmp_path / "returns.csv"), str(tmp_path / "catalog.csv"))
    deliveries = data["product_deliveries"]
    assert deliveries.count() == 61 + 1 + 60
    assert {r[0] for r in deliveries.select("delivery_point_id").distinct().collect()} == {"007", "008"}
    prepared = prepare(deliveries, data["product_returns"])
    rows = {r["date"]: r for r in prepared.collect()}
    assert len(rows) == 61  # the point with 60 days is not frequent enough
    assert rows[dt.date(2018, 1, 2)]["returns"] == 1.0
    assert rows[dt.date(2018, 1, 3)]["deliveries"] == 12.0 + 2.5
    assert rows[dt.date(2018, 1, 3)]["returns"] == 0.0
    engineered = make_engineering(prepared)
    assert engineered["quantity_features"].count() == 31
    assert engineered["gap_features"].count() == 30
