"""Jobs for dataset splitting and for model selection, training, evaluation and explanation."""
