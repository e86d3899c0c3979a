"""Customers with shared tax ids, and products of shared invoices, against plain versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from armazem.plans.baskets import bought_together
from armazem.plans.customers import unify_customers


def test_a_tax_id_shared_by_thousands(spark):
    people = [(i, None, "111.222.333-44" if i % 3 else f"{i:011d}") for i in range(50, 6_000)]
    people += [(1, None, " 11122233344\t"), (2, None, "123"), (3, None, None), (4, None, "01112223334"), (1, None, " 11122233344\t")]
    companies = [(10_000, None, "11.222.333/0001-44"), (9_999, None, "11222333000144"), (9_998, None, "11122233344")]
    frames = [spark.createDataFrame(rows, f"id bigint, nome string, {key} string") for rows, key in ((people, "cpf"), (companies, "cnpj"))]
    found = {row.id_dim_cliente: tuple(row)[1:] for row in unify_customers(*frames).collect()}
    shared = sum(1 for i in range(50, 6_000) if i % 3) + 1
    assert len(found) == 5_950 + 4 + 3
    assert found[1] == found[5_999] == ("11122233344", 1, shared)
    assert found[2] == (None, 2, 1) and found[3] == (None, 3, 1) and found[4] == ("01112223334", 4, 1) and found[9_998] == (None, 9_998, 1)
    assert found[10_000] == ("11222333000144", 9_999, 2)
    with pytest.raises(Exception, match="both a person and a company: 7"):
        unify_customers(spark.createDataFrame([(7, "1")], "id bigint, cpf string"), spark.createDataFrame([(7, "2")], "id bigint, cnpj string")).collect()


def test_pairs_with_a_very_large_basket(spark):
    rng = random.Random(2)
    lines = [(f"{i}_{k}", rng.choice([1, 2, 3, rng.randrange(60)])) for i in range(300) for k in range(rng.randrange(1, 9))]
    lines += [(f"1000_{k}", k % 80) for k in range(200)]
    sales = spark.createDataFrame(lines, "chave_negocio string, id_dim_produto bigint")
    baskets = defaultdict(set)
    for key, product in lines:
        baskets[key.split("_")[0]].add(product)
    alone = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    wanted = {pair: (n, n / alone[pair[0]], n / alone[pair[1]], n * len(baskets) / (alone[pair[0]] * alone[pair[1]])) for pair, n in pairs.items() if n >= 5}
    for block in (1_000, 7):
        found = {(row[0], row[1]): tuple(row)[2:] for row in bought_together(sales, block=block).collect()}
        assert found.keys() == wanted.keys() and all(found[pair] == pytest.approx(wanted[pair]) for pair in wanted)
