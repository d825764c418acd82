"""Plans: the report pipeline, the named queries, the report document and batch writer."""

from shelfscope.plans.pipeline import ReportPipeline

__all__ = ["ReportPipeline"]
