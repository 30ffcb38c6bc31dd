"""The daily history of switch flows against the flows themselves."""

from __future__ import annotations

from itertools import groupby

from ledgerlens import jobs


def test_trend_fills_gaps_and_adds_up(spark, small):
    trend = jobs.switch_flow_trend(spark, small).collect()
    flows = {(r.date, r.parti_origine, r.entite_politique): r.n for r in jobs.switch_flows(spark, small).collect()}
    assert flows and {(r.date, r.parti_origine, r.entite_politique): r.n for r in trend if r.n} == flows
    assert len(trend) == 20 * len({r.date for r in trend})

    def pair(r):
        return r.parti_origine, r.entite_politique

    for _, rows in groupby(sorted(trend, key=lambda r: (pair(r), r.date)), key=pair):
        counts = [(r.n, r.diff_precedent) for r in rows]
        assert [d for _, d in counts] == [None] + [b[0] - a[0] for a, b in zip(counts, counts[1:], strict=False)]
