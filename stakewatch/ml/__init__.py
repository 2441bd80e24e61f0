"""Training, evaluation, storage and inference for models that predict high-risk flags."""
