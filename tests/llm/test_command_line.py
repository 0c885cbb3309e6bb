from spokewise.llm.__main__ import main


def test_save_option_writes_query_result(spark, sample_data, tmp_path):
    main(["line_dedup", str(sample_data / "sf0.001"), "--save", f"{tmp_path}/result"])
    documents = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    assert spark.read.parquet(f"{tmp_path}/result").count() == documents.count()
