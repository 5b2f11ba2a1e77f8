import random
from itertools import combinations

from cabledger.llm.prefix_filter import split_groups
from tests.llm.support import table

TEMPLATE = set(range(-80, 0))


def split(spark, sets, groups=None):
    rows = [
        (groups[node] if groups else 0, node, len(node_elements), element)
        for node, node_elements in enumerate(sets)
        for element in node_elements
    ]
    elements_df = table(spark, rows, "group long, node long, size long, element long")
    return {row.node: row for row in split_groups(elements_df, 80).collect()}


def make_page(page_id, num_elements):
    return TEMPLATE | set(range(100 * page_id, 100 * page_id + num_elements))


def test_pairs_meeting_jaccard_threshold_stay_in_same_group(spark):
    rng, sets, groups = random.Random(0), [], []
    for group in range(300):
        base_set = set(range(rng.randint(1, 20)))
        for _ in range(rng.randint(2, 4)):
            sets.append(base_set ^ set(rng.sample(range(1, 25), rng.randint(0, 4))))
            groups.append(group)
    margins = {
        (i, j): 100 * len(sets[i] & sets[j]) - 80 * len(sets[i] | sets[j])
        for i, j in combinations(range(len(sets)), 2)
        if groups[i] == groups[j]
    }
    assert list(margins.values()).count(0) > 10

    result = split(spark, sets, groups)
    assert all(
        result[i].group == result[j].group for (i, j), m in margins.items() if m >= 0
    )
    assert all(groups[row.group] == groups[node] for node, row in result.items())


def test_pages_sharing_a_template_are_grouped_only_when_similar(spark):
    unrelated = [make_page(page_id, 16 + page_id % 10) for page_id in range(200)]
    near_duplicate = make_page(7, 22)
    mostly_template = make_page(200, 5)
    similar_pages = [make_page(page_id, 15) for page_id in (201, 202, 203)]
    result = split(spark, [*unrelated, near_duplicate, mostly_template, *similar_pages])
    groups = {node: row.group for node, row in result.items()}
    assert groups == {7: 7, 200: 7, 201: 201, 202: 201, 203: 201, 204: 201}
    assert max(result.values(), key=lambda row: row.ties).node == 201
