import re
from pathlib import Path

import tripframe
from tripframe.plans.catalog import discover_plans


def test_documented_queries_match_catalog():
    docs_path = Path(tripframe.__file__).parents[1] / "docs" / "queries.md"
    documented_queries = re.findall(
        r"^(?:###|\|) `(\w+)`", docs_path.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(documented_queries) == list(discover_plans())
