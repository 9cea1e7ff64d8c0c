from datetime import date, datetime
from shelfcast.plans.weekly import forecast_weekly
from shelfcast.queries.incremental import weekly_forecast_cycle
from shelfcast.schemas import INVOICE_LINES


def march_timestamp(day):
    return datetime(2011, 3, day, 12)


def test_model_outperforms_baseline_over_weekly_cycle(spark, medium_dir):
    forecasts_pdf = weekly_forecast_cycle(spark, medium_dir).toPandas()
    assert forecasts_pdf.groupby("batch_no").size().tolist() == [350] * 8
    scored_pdf = forecasts_pdf.dropna()
    assert (scored_pdf.pred_model - scored_pdf.y_true).abs().mean() < 0.9 * (
        scored_pdf.pred_baseline - scored_pdf.y_true
    ).abs().mean()
    assert scored_pdf.pred_model.sum() > 0.1 * scored_pdf.y_true.sum()
