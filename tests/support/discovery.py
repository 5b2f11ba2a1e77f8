"""Discover the built-in queries so that new ones are tested automatically."""

import inspect

from cabledger.estimates import queries as estimates
from cabledger.models import queries as models
from cabledger.network import queries as network
from cabledger.plans import queries as plans
from cabledger.quality import queries as quality
from cabledger.reports import queries as reports
from cabledger.streaming import queries as streaming


def discover_queries(*modules):
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


ALL_QUERIES = discover_queries(
    estimates, models, network, plans, quality, reports, streaming
)
