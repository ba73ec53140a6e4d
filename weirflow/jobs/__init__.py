"""The jobs a team deploys. Each takes its sources, outputs and checkpoint as arguments."""
