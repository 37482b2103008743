"""Test the CLI and ad hoc SQL interfaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clipyard import cli
from clipyard.functions import masks, scores, vectors
from clipyard.plans.adhoc import create_views, query_site
from clipyard.plans.tags import videos_by_tag_view
from clipyard.sources.merging import MergeRule
from clipyard.sources.tables import Table
from tests.support import collect_sorted_tuples


def test_cli_runs_job_with_options(spark, site, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = site(
        videos=[
            dict(videoid="mine", userid="u", tags=["x", "y"]),
            dict(videoid="other"),
        ]
    )
    options = ["--filters", '{"own": {"userid": "u"}}', "--highlighted", "y", "z"]
    cli.main(["--save-result", output_dir, "filter_videos", data_dir, *options])
    assert "mine" in capsys.readouterr().out
    assert collect_sorted_tuples(
        Table(spark, output_dir).read(), "filter_name", "shared_tags"
    ) == [("own", ["y"])]


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.get_jobs().items()
    )


def test_views_are_masked_by_default(spark, site):
    # Synthetic email address.
    data_dir = site(user_profiles=[dict(userid="u", email="a@x.example")])
    assert collect_sorted_tuples(
        query_site(spark, data_dir, "SELECT email FROM users")
    ) == [("a*********e",)]
    assert collect_sorted_tuples(
        query_site(spark, data_dir, "SELECT email FROM users", unmasked=True)
    ) == [("a@x.example",)]


def test_stored_table_can_be_queried(spark, site, empty_dir, output_dir):
    videos_by_tag_view(
        spark, site(videos=[dict(videoid="v", tags=["x", "y"])]), output_dir
    )
    query = "SELECT videoid FROM videos_by_tag WHERE tag = 'y'"
    assert collect_sorted_tuples(
        query_site(spark, empty_dir, query, stored=[f"{output_dir}/videos_by_tag"])
    ) == [("v",)]


def test_stored_tables_are_masked_and_merged(spark, empty_dir, output_dir):
    # Synthetic credentials.
    account_df = spark.createDataFrame(
        [("a@x.example", "secret")], "email string, password string"
    )
    paths = [f"{output_dir}/{name}" for name in ("user_credentials", "login_attempts")]
    Table(spark, paths[0]).replace(account_df)
    for _ in range(2):
        Table(spark, paths[1], merge=MergeRule(["email"])).add(account_df)
    query = "TABLE user_credentials UNION ALL TABLE login_attempts"
    rows = collect_sorted_tuples(query_site(spark, empty_dir, query, stored=paths))
    assert [(email, len(password)) for email, password in rows] == [
        ("a*********e", 64)
    ] * 2


def test_every_view_can_be_queried(spark, sample_dir):
    assert all(spark.table(name).first() for name in create_views(spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "function", "arguments"),
    [
        ("avg_rating", scores.average_rating, "(4, 13), (20, 87), (0, 0), (NULL, 3)"),
        ("popularity_score", scores.popularity, "(320, 12, 58), (0, 1, 5), (9, 0, 0)"),
        (
            "redact_email_domain",
            masks.redact_domain,
            "('a@b@c'), ('@b'), ('ab'), (NULL)",
        ),
        (
            "similarity_cosine",
            vectors.cosine,
            "(array(3F, 4F), array(1F, 0F)), (array(0F), array(1F))",
        ),
        (
            "similarity_dot_product",
            vectors.dot_product,
            "(array(3F, 4F), array(1F, 2F))",
        ),
        (
            "similarity_euclidean",
            vectors.euclidean_distance,
            "(array(3F, 4F), array(1F, 2F))",
        ),
    ],
)
def test_sql_functions_match_column_functions(
    spark, empty_dir, name, function, arguments
):
    input_df = query_site(spark, empty_dir, f"SELECT * FROM VALUES {arguments}")
    sql_result_df = input_df.selectExpr(
        f"{name}({', '.join(input_df.columns)}) AS result"
    )
    assert collect_sorted_tuples(sql_result_df) == collect_sorted_tuples(
        input_df.select(function(*map(F.col, input_df.columns)).alias("result"))
    )
