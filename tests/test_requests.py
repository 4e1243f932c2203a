"""Feature documents: one per answerable request, in rank order, empty ones included."""

import json
import os

from gtrack.plans import jobs
from tests.compare import duck


def test_documents_agree_with_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = {r.request_id: r for r in jobs.request_features_json(spark, root).collect()}
    counts = {r.request_id: r.features for r in jobs.request_feature_counts(spark, root).collect()}
    assert set(docs) == set(counts)
    for rid, r in docs.items():
        features = json.loads(r.document)["features"]
        assert len(features) == r.feature_count == counts[rid]
        starts = [f["start"] for f in features]
        assert starts == sorted(starts)
        assert all(v is not None for f in features for v in f.values())
    assert any(r.feature_count == 0 and json.loads(r.document) == {"features": []} for r in docs.values())


def test_arrival_delays(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = duck(root).sql("""
        with first as (
          select track_id, epoch_us(received_at) - epoch_us(requested_at) as d from region_requests
          qualify row_number() over (partition by request_id order by received_at, requested_at desc, track_id) = 1)
        select track_id, count(*), quantile_disc(d, 0.5), quantile_disc(d, 0.9), quantile_disc(d, 0.95), quantile_disc(d, 0.99), max(d)
        from first group by 1""").fetchall()
    assert sorted(map(tuple, jobs.request_latency_percentiles(spark, root).collect())) == sorted(want)
