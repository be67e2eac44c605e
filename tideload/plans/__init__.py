"""Job plans: connection profiles, decoded steps, the step runner and the process log."""
