"""Persist model parameters as JSON. Like Spark's own model writers, this uses the active session."""

import json

from pyspark.sql import SparkSession

from watchtide.sources.files import Folder

_PARAMETERS_FILE = "parameters.json"


def save_parameters(path: str, **parameters) -> None:
    """Save parameters to a model directory. Raise ``FileExistsError`` if it already has a parameters file."""
    folder = Folder(SparkSession.active(), path)
    if folder.exists(_PARAMETERS_FILE):
        raise FileExistsError(folder.path(_PARAMETERS_FILE))
    folder.write_text(_PARAMETERS_FILE, json.dumps(parameters))


def load_parameters(path: str) -> dict:
    """Load the parameters of a saved model."""
    return json.loads(Folder(SparkSession.active(), path).read_text(_PARAMETERS_FILE))
