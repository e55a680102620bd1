"""Fair ratings, learnt categories and refreshed products.  All products and reviews are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from compare import spark_rows
from glimmer.operators.fair_ratings import fit_offsets
from glimmer.plans import labelling, learning_jobs, product_refresh
from glimmer.sources.tables import read_tables

RATED = "parent_asin string, user_id string, rating double"


def exact_offsets(rows):
    """Adjusted ratings by solving the whole system at once."""
    products, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    wide = np.zeros((len(rows), len(products) + len(users)))
    for i, (p, u, _) in enumerate(rows):
        wide[i, products.index(p)] = wide[i, len(products) + users.index(u)] = 1
    stars = np.array([r[2] for r in rows])
    found = np.linalg.solve(wide.T @ wide + 5 * np.eye(wide.shape[1]), wide.T @ (stars - stars.mean()))
    return dict(zip(products, stars.mean() + found)), dict(zip(users, found[len(products):]))


def test_two_products_of_one_reviewer(spark):
    found, _ = fit_offsets(spark.createDataFrame([("A", "u", 5.0), ("B", "u", 3.0)], RATED))
    assert {r.parent_asin: round(r.adjusted_rating, 6) for r in found.collect()} == {"A": 4.166667, "B": 3.833333}


def test_offsets_solve_the_whole_system(spark):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.4 else f"p{rng.randrange(25)}", "busy" if rng.random() < 0.3 else f"u{rng.randrange(60)}", float(rng.randint(1, 5)))
            for _ in range(900)]
    rows += rows[:40]
    found, users = fit_offsets(spark.createDataFrame(rows + [(None, "u1", 1.0), ("p1", None, 1.0), ("p1", "u1", None)], RATED))
    products, reviewers = exact_offsets(rows)
    got = {r.parent_asin: r for r in found.collect()}
    assert got.keys() == products.keys() and all(abs(got[p].adjusted_rating - products[p]) < 1e-5 for p in products)
    for p, r in got.items():
        own = [x[2] for x in rows if x[0] == p]
        assert r.review_count == len(own) and abs(r.mean_rating - sum(own) / len(own)) < 1e-9
    assert all(abs(r.rating_offset - reviewers[r.user_id]) < 1e-5 for r in users.collect()) and users.count() == len(reviewers)


@pytest.mark.parametrize("rows", [[], [("A", "u", 4.0)] * 3])
def test_offsets_without_differences(spark, rows):
    found, _ = fit_offsets(spark.createDataFrame(rows, RATED))
    assert [tuple(r) for r in found.collect()] == [("A", 3, 4.0, 4.0)] * bool(rows)


PRODUCT = "parent_asin string, main_category string, title string, features array<string>, description array<string>, price string, categories array<string>"


def write_shop(spark, root, products):
    spark.createDataFrame(products, PRODUCT).write.parquet(f"{root}/products.parquet")
    spark.createDataFrame([("new", "u", 5.0), ("new", "v", 5.0), ("p0", "u", 1.0)], RATED).write.parquet(f"{root}/reviews.parquet")
    spark.createDataFrame([(1, "hair", "Haircare"), (2, "skin", "Skincare")], "rule_no bigint, pattern string, category string").write.parquet(f"{root}/category_rules.parquet")


def test_categories_follow_the_wording(spark, tmp_path):
    rng, kinds = random.Random(5), {"Hair": ["shampoo", "conditioner"], "Skin": ["serum", "toner"], "Tools": ["brush", "mirror"]}
    rows = []
    for i in range(600):
        kind = rng.choice(list(kinds))
        title = " ".join([rng.choice(["Lumo", "Veda", "Oriz"]), rng.choice(kinds[kind]), str(i)])
        rows.append((f"p{i}", "All Beauty", title, rng.choices(["soft", "big", "new"], k=2), None, None, ["Beauty", kind]))
    rows += [rows[0], ("new", "All Beauty", "Veda shampoo", [], [], None, None), ("q", "All Beauty", None, None, None, None, []), ("x", "Toys", "shampoo", [], [], None, None)]
    write_shop(spark, tmp_path, rows)
    found = learning_jobs.predict_missing_categories(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) - 1
    truth = {r[0]: {"Hair": "Haircare", "Skin": "Skincare"}.get(r[6][1], "none") for r in rows[:600]}
    held = [r for r in found if r.held_out]
    assert 60 < len(held) < 180 and all(r.parent_asin in truth for r in held)
    assert sum(r.predicted_category != truth[r.parent_asin] for r in held) < 0.1 * len(held)
    assert {r.predicted_category for r in found if r.parent_asin == "new"} == {"Haircare"}
    assert len({tuple(r) for r in found if r.parent_asin == "p0"}) == 1
    out = learning_jobs.settings.job_dir(spark, "predict_missing_categories", str(tmp_path))
    assert [(r.predicted_category, r.review_count) for r in spark.read.json(out + "/won_back").collect()] == [("Haircare", 2)]


@pytest.mark.parametrize("rows, want", [([("a", "All Beauty", "Comb", [], [], None, None)], "none"), ([("a", "All Beauty", "Comb", [], [], None, ["Hair"])] * 2, None)])
def test_categories_with_little_to_learn(spark, tmp_path, rows, want):
    write_shop(spark, tmp_path, rows)
    found = learning_jobs.predict_missing_categories(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.predicted_category in ([want] if want else ["none", "Haircare"]) for r in found)


def test_refresh_equals_a_new_build(spark, odd_root, tmp_path, monkeypatch):
    products, reviews, lexicon, rules = read_tables(spark, odd_root, "products", "reviews", "lexicon", "category_rules")
    base, build = str(tmp_path), lambda crawl: sorted(spark_rows(labelling.analysis_table(crawl, reviews, lexicon, rules)), key=repr)
    refresh = lambda crawl: product_refresh.refresh(spark, base, crawl, reviews, lexicon, rules)
    table = lambda: sorted(spark_rows(product_refresh.table_rows(spark, base)), key=repr)
    keys = [r[0] for r in labelling.categorized_products(products, rules).where("new_main_category IS NOT NULL AND parent_asin IS NOT NULL")
            .join(reviews, "parent_asin", "left_semi").select("parent_asin").distinct().orderBy("parent_asin").limit(4).collect()]
    key = "coalesce(parent_asin, parent_asin_alt)"
    quoted = [f"{key} <=> '{k}'" for k in keys]
    without = products.where(f"NOT ({quoted[0]})")
    # One product enters, one leaves its section, one gets a new name and one is listed once more.
    fresh = products.selectExpr(*(f"CASE WHEN {quoted[1]} THEN 'Toys' ELSE main_category END AS main_category" if c == "main_category" else
                                  f"CASE WHEN {quoted[2]} THEN 'New name' ELSE title END AS title" if c == "title" else c for c in products.columns))
    fresh = fresh.union(products.where(quoted[3]).limit(1))
    refresh(without)
    before = table()
    assert before == build(without)

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(product_refresh.commits, "commit", stop)
    with pytest.raises(OSError):
        refresh(fresh)
    monkeypatch.undo()
    assert table() == before
    assert refresh(fresh) == 4
    assert table() == build(fresh) != before
    assert refresh(fresh) == 0
    product_refresh.fold(spark, base)
    assert len(product_refresh._folders(spark, base)) == 1 and table() == build(fresh)
    assert refresh(fresh) == 0
    refresh(without)
    assert table() == before
    assert refresh(products.limit(0)) > 0 and table() == []
