{{_trend_lift}}
