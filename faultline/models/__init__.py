"""Models trained on the logs. Predictive models train on earlier days and score the most recent, held-out days."""
