"""Temperature forecasting and evaluation using kernel regression and regression trees."""
