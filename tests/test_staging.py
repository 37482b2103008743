"""Tests for staging and enhancing documents, resuming both jobs, and importing raw files.

All documents are synthetic, including the deliberately corrupted ones.
"""

from __future__ import annotations

import json

import pytest

from clipyard.operators.rewriting import PromptedModel
from clipyard.plans import enhancing, importing, loading, staging
from clipyard.session import with_settings
from clipyard.sources import layouts
from clipyard.sources.files import read_csv_lines, read_typed_csv
from tests.support import (
    report,
    collect_dicts,
    read_output_table,
    read_output_json,
    collect_sorted_tuples,
    uid,
)


def staged(
    video_id, text="spoken words", folder="staging", available=True, **fields
) -> dict:
    document = dict(
        video_id=video_id,
        title=f"About {video_id}",
        transcript=dict(available=available, text=text),
    )
    return dict(
        file_path=f"{folder}/{video_id}.json",
        body=json.dumps(document | fields, indent=2),
    )


def make_listing(listing_id, video_id, title) -> dict:
    tracks = [
        dict(language_code=code, segments=[dict(start=0, duration=1, text=code)])
        for code in ("en", "fr", "de")
    ]
    return dict(
        listing_id=listing_id,
        video_id=video_id,
        source_kind="channel",
        sourceid="c",
        title=title,
        caption_tracks=tracks,
    )


def test_staging_resumes_without_overwriting_existing_documents(
    spark, site, output_dir, stopping_at
):
    def run_staging(*listings):
        data_dir = site(source_listings=list(listings), staged_files=[staged("old")])
        return staging.stage_videos_resume(
            spark, data_dir, output_dir, term="C++", languages=["de", "fr"]
        )

    with stopping_at("manifest"):
        run_staging(
            make_listing(1, "a", "c++ talk"),
            make_listing(2, "old", "C++"),
            make_listing(3, "other", "C"),
        )
    result = run_staging(
        make_listing(1, "a", "c++, retitled"), make_listing(4, "b", "More C++")
    )
    assert collect_sorted_tuples(result, "video_id", "language_code") == [
        ("a", "de"),
        ("b", "de"),
    ]
    first, second = read_output_json(output_dir, "staging")
    assert (first["title"], first["tags"], second["video_id"]) == (
        "c++ talk",
        ["talk"],
        "b",
    )
    assert first["transcript"]["segments"] == [dict(start=0, duration=1, text="de")]
    assert [entry["file_name"] for entry in report(spark, output_dir, "manifest")] == [
        "a.json",
        "b.json",
        "old.json",
    ]
    assert report(spark, output_dir, "manifest_summary")[0]["total_videos"] == 3


def test_listing_to_catalog_pipeline_with_shared_output_dir(spark, site, output_dir):
    data_dir = site(
        source_listings=[
            make_listing(1, "a", "Database guide")
            | dict(published_at="2024-05-01T08:00:00Z")
        ]
    )
    staging.stage_videos_resume(spark, data_dir, output_dir)
    enhancing.enhance_descriptions(spark, data_dir, output_dir)
    (video,) = collect_dicts(enhancing.build_video_catalog(spark, data_dir, output_dir))
    assert (video["name"], video["category"], video["tags"]) == (
        "Database guide",
        "Tutorial",
        ["database"],
    )
    assert video["location"].endswith("/embed/a")
    assert video["description"].startswith("Database guide\n\nMain topics:")


def test_skipped_files_are_counted(spark, site, output_dir):
    files = [
        staged("a"),
        staged("b", ""),
        staged("c", available=False),
        staged("d"),
        staged(""),
    ]
    files += [
        staged("d", folder="enhanced", published_at="x", description="y"),
        staged("e", folder="enhanced"),
    ]
    files += [
        dict(file_path=f"{folder}/cut.json", body='{"video_id": "')
        for folder in ("staging", "enhanced")
    ]
    data_dir = site(staged_files=files)
    for job in (
        staging.staging_manifest,
        enhancing.enhancement_worklist,
        enhancing.build_video_catalog,
    ):
        job(spark, data_dir, output_dir)
    skipped_counts = dict(unreadable_files=1, invalid_files=1)
    assert report(spark, output_dir, "manifest_summary") == [
        dict(total_videos=4) | skipped_counts
    ]
    assert report(spark, output_dir, "catalog_summary") == [
        dict(videos=1) | skipped_counts
    ]
    assert report(spark, output_dir, "worklist_summary") == [
        dict(without_transcript=1, empty_transcript=1, already_enhanced=1, pending=1)
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_enhancement_leaves_only_failures_in_worklist(spark, data_dir, output_dir):
    def get_pending_ids():
        return set(
            collect_sorted_tuples(
                enhancing.enhancement_worklist(spark, data_dir, output_dir), "video_id"
            )
        )

    pending = get_pending_ids()
    enhanced = enhancing.enhance_descriptions(spark, data_dir, output_dir)
    failed = set(
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "failures"), "video_id"
        )
    )
    assert collect_sorted_tuples(
        enhanced.filter("enhanced_description != ''"), "video_id"
    ) == sorted(pending - failed)
    assert get_pending_ids() == failed and len(failed) <= len(pending) // 2


def test_default_description_uses_full_transcript(spark, site):
    filler_text = "so well you know " * 2000
    files = [
        staged("a", filler_text + "sourdough starters need feeding"),
        *[staged(str(n), filler_text) for n in range(3)],
    ]
    (row,) = collect_dicts(
        enhancing.enhance_descriptions(spark, site(staged_files=files)).filter(
            "video_id = 'a'"
        )
    )
    title, topics, quotes = row["enhanced_description"].split("\n\n")
    assert title == "About a" and topics.startswith(
        "Main topics: feeding, need, sourdough, starters"
    )
    assert "sourdough starters need feeding" in quotes and len(quotes) < 500


def test_rerun_calls_model_only_for_missing_descriptions(
    spark, site, output_dir, stopping_at
):
    def make_model(name, fail_on):
        def generate(prompt):
            if fail_on in prompt:
                raise TimeoutError("too slow")
            return f"{name}: {prompt.partition('Transcript:')[2].strip()}"

        return PromptedModel(name, lambda: generate, max_words=1)

    data_dir = site(staged_files=[staged(f"v{i}") for i in range(10)])
    with stopping_at("enhanced", write=3):
        enhancing.enhance_descriptions(
            spark,
            data_dir,
            output_dir,
            make_model("first", "About v3"),
            videos_per_commit=3,
        )
    rows = collect_dicts(
        enhancing.enhance_descriptions(
            spark, data_dir, output_dir, make_model("second", "About v3")
        )
    )
    assert {row["model"] for row in rows} == {"first", "second"} and len(rows) == 9
    assert set(
        collect_sorted_tuples(read_output_table(spark, output_dir, "failures"))
    ) == {("v3", "TimeoutError: too slow")}
    final_df = enhancing.enhance_descriptions(
        spark, data_dir, output_dir, make_model("third", "nothing of the kind")
    )
    assert collect_sorted_tuples(
        final_df.filter("model = 'third'"), "video_id", "enhanced_description"
    ) == [("v3", "third: spoken\n\n[Transcript truncated for length]")]
    assert read_output_table(spark, output_dir, "failures").count() == 0


def test_import_includes_files_spark_treats_as_hidden(spark, tmp_path):
    source_dir = tmp_path / "collected files"
    data_dir = str(tmp_path / "data")
    (source_dir / "staging").mkdir(parents=True)

    def write_and_import(*video_ids):
        for file in map(staged, video_ids):
            (source_dir / file["file_path"]).write_text(file["body"])
        return collect_sorted_tuples(
            importing.import_staged_files(spark, data_dir, str(source_dir))
        )

    assert len(write_and_import("_hidden", "-dash", "_manifest")) == 3
    assert ("staging/a+b (copy).json",) in write_and_import("a+b (copy)") and len(
        write_and_import()
    ) == 4
    manifest = staging.staging_manifest(spark, data_dir)
    assert collect_sorted_tuples(manifest, "video_id") == [
        ("-dash",),
        ("_hidden",),
        ("a+b (copy)",),
    ]


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path):
    lines = [f"tag {i},{i}" if i % 7 else "" for i in range(1, 2000)]
    (tmp_path / "tag_counts.csv").write_text(
        "\r\n".join(["\N{BYTE ORDER MARK}tag,count", *lines]), newline=""
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_sorted_tuples(read_csv_lines(spark, str(tmp_path)))
    assert [row[1:] for row in rows] == [
        ("tag_counts", "tag,count", line) for line in lines
    ]
    assert len({row[0] for row in rows}) == len(lines)


def test_imported_csv_files_can_be_loaded(spark, tmp_path):
    (tmp_path / "tags.csv").write_text(
        'tag,related_tags,category\nbread,{"yeast","flour"},Hobby\n'
    )
    (tmp_path / "tag_counts.csv").write_text('"tag","count"\n"bread","4"\n')
    data_dir = str(tmp_path / "data")
    assert collect_sorted_tuples(
        importing.import_csv_files(spark, data_dir, str(tmp_path))
    ) == [("tag_counts", 1), ("tags", 1)]
    assert collect_sorted_tuples(loading.repair_tags_csv(spark, data_dir)) == [
        ("bread", ["flour", "yeast"], "Hobby", True)
    ]
    assert collect_sorted_tuples(
        loading.load_counters_csv(spark, data_dir), "counter_key", "total"
    ) == [("bread", 4)]


def test_read_typed_csv_applies_schema(spark, tmp_path):
    path = tmp_path / "videos.csv"
    path.write_text(
        f'note,name,videoid,content_features,tags\nx,"two\n""lines""",{uid(1).upper()},"[1, 2]",NULL\n'
    )
    videos = read_typed_csv(spark, str(path), layouts.VIDEOS.with_dimension(2))
    assert videos.columns == list(layouts.VIDEOS.columns)
    assert collect_sorted_tuples(
        videos, "videoid", "name", "content_features", "tags", "added_date"
    ) == [(uid(1), 'two\n"lines"', [1, 2], None, None)]


def test_default_title_does_not_match_search_term(spark, site):
    listing = dict(listing_id=1, video_id="v", source_kind="channel", sourceid="c")
    assert (
        staging.stage_videos_resume(
            spark, site(source_listings=[listing]), term="title"
        ).count()
        == 0
    )
