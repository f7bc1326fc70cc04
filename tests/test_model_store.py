"""Published response models: what is read, what is trained, and how well held-out leads are scored."""

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from leadspark.plans import extra_jobs
from leadspark.sources.tables import Tables


def test_held_out_leads(spark, sf001, tmp_path):
    leads = extra_jobs.industry_leads(spark, sf001).where("inquiry is not null").cache()
    scored = extra_jobs.publish_industry_models(spark, sf001, str(tmp_path)).cache()
    by_label = leads.where("line_no % 5 != 0").groupBy("industry").agg(F.count_distinct(F.col("inquiry") == 1).alias("labels"))
    expected = leads.where("line_no % 5 = 0").join(by_label.where("labels = 2"), "industry").groupBy("industry").count()
    assert sorted(scored.groupBy("industry").count().collect()) == sorted(expected.collect())
    rate = leads.where("line_no % 5 = 0 and industry = 'real estate'").agg(F.avg((F.col("inquiry") == 1).cast("int"))).first()[0]
    assert scored.where("industry = 'real estate'").agg(F.avg("p")).first()[0] == pytest.approx(rate, abs=0.05)
    assert scored.where("p is null or p < 0 or p > 1").count() == 0


class StandIn:
    """Takes the place of a trained model and keeps the rows that it is given."""

    def transform(self, rows):
        self.rows = rows
        return VectorAssembler(inputCols=["m_year_built", "m_owner_age"], outputCol="probability").transform(rows)
