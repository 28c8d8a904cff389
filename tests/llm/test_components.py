from bugscope.llm.components import components


def test_chain_hub_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(1000, 1300)] + [(3, 1200)]
    links = spark.createDataFrame(chain + hub + hub[:5] + [(9, 9), (8, 7)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert {got[i] for i in range(101, 161)} == {100}
    assert {got[i] for i in (5, *range(1000, 1300))} == {3}
    assert got[8] == 7 and 9 not in got
    assert components(links.where("false")).count() == 0
