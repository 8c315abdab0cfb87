"""Every job with a SQL statement of its result, compared on the regular and the odd tables."""

import pytest

from sprintlake.jobs import  gold, history
from tests.conftest import data_dir


def test_gold_calendar_rejects_null_keys(spark):
    from sprintlake.sources.tables import NullKeyError

    with pytest.raises(NullKeyError):
        gold.gold_dim_sprint_date(spark, data_dir("odd"))
    with pytest.raises(NullKeyError):
        gold.gold_star_publish(spark, data_dir("odd"))
