import pytest

from treelens.llm.pretokens import load_vocabulary
from treelens.operators.joins import ROWS_PER_SLICE_CONF
from treelens.workspace import BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, with_settings):
    """Run a test with both join strategies: broadcast (small tables) and salted (large tables with skewed keys)."""
    salted_conf = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SLICE_CONF: "10",
    }
    with with_settings(salted_conf if request.param == "salted" else {}):
        yield
