"""Write jobs that orchestrate sources and operators and are safe to rerun."""
