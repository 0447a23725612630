"""End-to-end batch jobs. Each reads its inputs, applies operators and writes outputs that a rerun overwrites."""
