"""Test that the README examples run as written."""

from __future__ import annotations

import re
import runpy
from pathlib import Path

from tests.support import assert_rows_equal

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, tmp_path):
    script = tmp_path / "examples.py"
    script.write_text(
        "\n".join(re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL))
    )
    runpy.run_path(str(script))
    assert_rows_equal(spark.table("analytics.daily"), [(3, 1)])
