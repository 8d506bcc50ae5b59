from golden import write_tables
from pricetide.__main__ import _value, main


def test_param_values():
    assert _value("all") == "all"
    assert _value('"all"') == "all"
    assert _value("[10, 30]") == [10, 30]
    assert _value("20") == 20
    assert _value("2023-01-31") == "2023-01-31"


def test_cli_runs_a_job(spark, tmp_dir, capsys):
    write_tables(spark, tmp_dir)
    main(["price_snapshot", tmp_dir, "--run_date", "2023-01-31", "--selector", "all"])
    assert "price_snapshot: 6 rows" in capsys.readouterr().out
