from dataclasses import asdict
from unittest.mock import patch

import numpy as np
import pytest

from cardlake.llm import model_files
from cardlake.llm.language_id import LanguageModel
from cardlake.llm.model_files import load_model, save_model
from cardlake.llm.toxicity import Tagger


@pytest.mark.parametrize("languages", [["de", "日本語"], []])
def test_multipart_model_round_trips(spark, tmp_path, languages):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "model")
    centroids = rng.random((500, len(languages)), np.float32)
    model = LanguageModel(
        rng.random(500, np.float32),
        centroids,
        languages,
        rng.random((len(languages), 17)),
    )
    with patch.object(model_files, "PART_BYTES", 300):
        save_model(spark, model, path)
    loaded = load_model(spark, LanguageModel, path)
    np.testing.assert_equal(asdict(loaded), asdict(model))
    assert loaded.languages == languages and loaded.centroids.dtype == np.float32
    with pytest.raises(ValueError, match="holds no Tagger"):
        load_model(spark, Tagger, path)
