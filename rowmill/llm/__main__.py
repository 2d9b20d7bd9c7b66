"""CLI: `python -m rowmill.llm QUERY DATA_DIR` runs a query from `rowmill.llm.queries`."""

from rowmill.cli import main, discover_plans
from rowmill.llm import queries

if __name__ == "__main__":
    main(plans=discover_plans(queries))
