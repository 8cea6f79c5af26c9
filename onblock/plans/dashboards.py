"""Publish the datasets for the dashboard pages."""

from onblock.analytics.dashboards import page_extracts
from onblock.sources.folder import TableSource
from onblock.sources.layers import Layer


def publish_dashboards(star: TableSource, gold: Layer) -> dict[str, list[str]]:
    """Publish all dashboard datasets together as gold tables and return their names by page."""
    pages = page_extracts(star)
    gold.publish({table: df for page in pages.values() for table, df in page.items()})
    return {page: list(tables) for page, tables in pages.items()}
