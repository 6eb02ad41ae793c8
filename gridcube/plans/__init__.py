"""The plant and country pipelines and their reports, composed from the operators."""
