"""Sales ingestion and reconciliation on Spark."""

from tallyhouse.plans.load import load_folder
from tallyhouse.plans.setup import full_run, set_up
from tallyhouse.plans.views import serve_views
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "build_session",
    "full_run",
    "load_folder",
    "serve_views",
    "set_up",
]
