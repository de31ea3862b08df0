"""Print the predefined queries as Markdown: ``python -m watchthrough.plans > docs/queries.md``."""

from watchthrough.plans.catalog import TOPICS, get_topic_queries


def format_query_list() -> str:
    """Format query names and docstrings as one Markdown table per topic."""
    lines = [
        "# Ready-made queries",
        "",
        "Written by `python -m watchthrough.plans` from the queries' docstrings.",
    ]
    for topic in TOPICS:
        lines += [
            "",
            f"## `{topic.__name__}`",
            "",
            topic.__doc__,
            "",
            "| Query | Result |",
            "| --- | --- |",
        ]
        lines += [
            f"| `{name}` | {query.__doc__} |"
            for name, query in get_topic_queries(topic).items()
        ]
    return "\n".join(lines)


if __name__ == "__main__":
    print(format_query_list())
