"""DataFrame operators, from merging raw play events to training, applying and evaluating recommenders."""
