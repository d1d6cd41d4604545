from pyspark.sql import functions as F

from wxrisk.llm import language


def test_the_sample_takes_no_more_room_than_its_texts_have_features(spark, monkeypatch):
    held = []
    monkeypatch.setattr(language, "fit", lambda samples, languages, idf: held.extend(samples))
    rows = [(i, f"word{i} and some more", "en") for i in range(20)] + [(20 + i, f"palabra{i} y algo mas", "es") for i in range(20)]
    language.learned(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert len(held) == 40
    assert all(part.nbytes < 1000 for _, *parts in held for part in parts)
