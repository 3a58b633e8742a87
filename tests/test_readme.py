import re
from pathlib import Path


def test_quick_start_example_runs(spark, tmp_path, capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    (tmp_path / "feed.txt").write_text("1::One\n2::Two\n3::Three\n")
    (tmp_path / "ratings.txt").write_text("10::1::3 10::2::4 11::2::4 11::3::4\n")
    exec(example.replace("/data", str(tmp_path)), {"spark": spark})
    assert re.search(r"\[Two, Three\]\| *\[One\]", capsys.readouterr().out)
