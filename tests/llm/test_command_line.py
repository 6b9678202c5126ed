from cohortkit.llm.__main__ import main


def test_html_extraction_job_writes_one_row_per_page(spark, tiny_sample_data, tmp_path):
    main(["html_extraction", tiny_sample_data, str(tmp_path / "out")])
    output = spark.read.parquet(str(tmp_path / "out"))
    pages = spark.read.parquet(f"{tiny_sample_data}/pages.parquet")
    assert output.columns == ["page_id", "url", "text", "n_chars"]
    assert output.where("n_chars > 0 AND text NOT LIKE '%©%'").count() == pages.count()
